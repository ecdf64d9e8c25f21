"""Machine learning models trained on historical events."""
