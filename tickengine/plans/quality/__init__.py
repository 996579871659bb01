"""Data quality checks for the feed and stored data."""
