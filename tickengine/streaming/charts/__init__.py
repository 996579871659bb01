"""Streaming jobs that supply data to charts and quote boards."""
