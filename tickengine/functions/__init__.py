"""Column-level helpers shared by all jobs, built on Spark SQL expression strings."""
