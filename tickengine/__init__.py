"""Stock tick analytics on Spark: from raw frames to bars, moving averages, stores and reports."""

__version__ = "0.1.0"
