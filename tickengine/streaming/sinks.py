"""Streaming sinks. Batch writes to every folder sink here are atomic and idempotent."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickengine.operators.latest import get_latest_per_key
from tickengine.schemas import Fields, to_ddl
from tickengine.session import shuffle_partitions
from tickengine.sources.stores import append_batch, read_batches
from tickengine.sources.topics import FolderTopic, open_topic


def build_append_writer(
    rows: DataFrame, path: str, split_by: Sequence[str] = ()
) -> DataStreamWriter:
    """Build a writer that appends final rows to a Parquet table partitioned by ``split_by``."""
    return (
        rows.writeStream.format("parquet").partitionBy(*split_by).option("path", path)
    )


def read_append_sink(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read the committed rows from a ``build_append_writer`` sink."""
    return spark.read.schema(to_ddl(fields)).parquet(path).selectExpr(*fields)


def build_update_writer(rows: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that logs each batch's updated aggregates; read with ``read_update_sink``."""
    return rows.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: append_batch(batch_df, path, batch_id)
    )


def read_update_sink(
    spark: SparkSession, path: str, fields: Fields, key: Sequence[str]
) -> DataFrame:
    """Read the latest row per ``key`` from a ``build_update_writer`` sink."""
    value_columns = [name for name in fields if name not in key]
    return get_latest_per_key(
        read_batches(spark, path, to_ddl(fields)), key, "batch", value_columns
    )


def publish_in_order(
    rows: DataFrame,
    batch_id: int,
    address: str,
    encode: Callable[[DataFrame], DataFrame],
) -> None:
    """Serialise a batch of bars or averages with ``encode`` and publish in time order per symbol.

    A symbol has at most one row per second and window length, so hot symbols do not cause skew.
    """
    partitioned_df = rows.repartition(shuffle_partitions(rows.sparkSession), "symbol")
    sorted_df = partitioned_df.sortWithinPartitions("start_time", "end_time")
    open_topic(address).publish(encode(sorted_df), batch_id)


def read_last_published(
    spark: SparkSession, folder: str, fields: Fields, key: Sequence[str]
) -> DataFrame:
    """Read the ``fields`` of the latest message per ``key`` from a folder topic."""
    messages = FolderTopic(folder).read(spark, {"record_id": "bigint", **fields})
    return get_latest_per_key(
        messages, key, "record_id", [name for name in fields if name not in key]
    )
