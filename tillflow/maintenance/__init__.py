"""Batch jobs that backfill, repair and clean up the output tables."""
