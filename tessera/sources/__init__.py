"""Loaders for raw inputs and sinks for stored tables."""
