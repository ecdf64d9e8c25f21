"""Event sources: history tables, broker topics and stored messages."""
