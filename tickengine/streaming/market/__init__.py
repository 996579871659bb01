"""Streaming jobs for market alerts and trading activity monitoring."""
