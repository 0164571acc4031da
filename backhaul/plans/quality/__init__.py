"""Data quality checks for the feeds and their join."""
