"""Market reports and trading signals."""
