"""Models trained on feed entries and previous results."""
