"""Streaming jobs that populate the daily stores."""
