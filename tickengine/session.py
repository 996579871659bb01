"""Spark session creation and configuration.

Results do not depend on a session built here: jobs accept any session, in any time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Artifact isolation gives each session, and so each stream, its own class loader, which recompiles
# the same generated code repeatedly. It is only needed by sessions that add their own classes.
SHARED_CODE_CONF = {"spark.sql.artifact.isolation.enabled": "false"}

SESSION_CONF = {
    **SHARED_CODE_CONF,
    "spark.ui.enabled": "false",
    # The default, INT96, has no min/max statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    app_name: str = "tickengine", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and cluster size come from ``spark-submit``."""
    merged_conf = {**SESSION_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=merged_conf).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply ``conf`` inside the block and restore the previous settings on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
