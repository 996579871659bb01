"""Streaming jobs that populate, clean and monitor the tick topic."""
