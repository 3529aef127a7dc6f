"""Structured Streaming versions of the incremental jobs.

Inputs arrive as Parquet files in a folder; each job keeps its progress in a
checkpoint folder, so a restarted query picks up exactly where it stopped.
Sinks are written from ``foreachBatch`` in a way that a replayed batch
replaces its own earlier output instead of adding to it.
"""
