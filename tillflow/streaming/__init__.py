"""Structured Streaming jobs and the main application that combines them."""
