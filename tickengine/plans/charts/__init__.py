"""Jobs that prepare bars and moving averages for charting."""
