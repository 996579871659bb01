"""Streaming jobs that build bars and their moving averages."""
