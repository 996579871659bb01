"""Streaming jobs.

Each job has two entry points. ``<name>_job(spark, settings)`` builds it for any source, sink and
checkpoint, ready to ``run()``. A companion function taking ``(spark, data_dir)`` replays a
captured table through the same job and returns the rows written to the sink.
"""
