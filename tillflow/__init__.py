"""Streaming and batch analytics for shop events on Apache Spark."""

__version__ = "0.1.0"
