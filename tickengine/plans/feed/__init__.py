"""Jobs that process the raw feed, the message topics and the tick archive."""
