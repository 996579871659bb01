"""Data sources and sinks: tables, topics, daily stores and relational databases."""
