"""Parquet sinks that support concurrent reads and retry-safe writes."""
