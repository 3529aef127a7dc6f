"""Operators that prepare text corpora, conversations and vectors for language-model training.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the stored tables of a folder.
"""
