"""Message topics backed by Kafka or by a folder of Parquet files.

An address is either ``kafka://host:port[,host:port]/topic`` or a path. Both backends expose the
same schema, so jobs work with either one.
"""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import alias_columns
from tickengine.schemas import FRAME_COLUMNS, MESSAGE_COLUMNS, Fields, to_ddl
from tickengine.sources.files import Folder
from tickengine.sources.stores import append_batch

StartPosition = Literal["earliest", "latest"]

_KAFKA_SCHEME = "kafka://"
_KAFKA_PARTITION_BITS = 16
# Transactions and log compaction leave offset gaps, so peeking at a single offset is not enough.
_MAX_PEEK_OFFSETS = 1000

# A folder topic's record IDs are unique for up to this many write tasks per batch.
_TASKS_PER_BATCH = 1 << 22
# Matches a file URI's scheme and authority, which Spark formats inconsistently.
_URI_PREFIX = "^[^/]*(//[^/]*)?"


@dataclass(frozen=True)
class ReadOptions:
    """Options for reading a topic as a stream.

    ``progress_dir`` is the reader's private state folder. ``max_per_batch`` counts messages for
    Kafka and files for a folder. ``min_tasks`` is the minimum number of tasks per batch.
    ``position_metric`` names the observed metric in which each batch reports the write time of
    its latest file or message.
    """

    progress_dir: str
    start: StartPosition = "earliest"
    max_per_batch: int | None = None
    min_tasks: int | None = None
    tolerate_data_loss: bool = False
    position_metric: str | None = None


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Publishing to it is exactly-once."""

    path: str

    def read(self, spark: SparkSession, columns: Fields = MESSAGE_COLUMNS) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        reader = spark.read.schema(to_ddl(columns)).option("recursiveFileLookup", True)
        return reader.parquet(self._location(spark))

    def stream(
        self, spark: SparkSession, columns: Fields, options: ReadOptions
    ) -> DataFrame:
        """Read the topic as a stream, processing files in modification time order."""
        reader = spark.readStream.schema(to_ddl(columns)).options(
            recursiveFileLookup=True, ignoreMissingFiles=options.tolerate_data_loss
        )
        if options.max_per_batch:
            reader = reader.option("maxFilesPerTrigger", options.max_per_batch)
        df = reader.parquet(self._location(spark))
        if options.start == "latest":
            # Filtering only on file metadata lets Spark prune skipped files without opening them.
            path = F.regexp_replace("_metadata.file_path", _URI_PREFIX, "")
            df = df.filter(
                ~path.isin(self._files_at_first_start(spark, options.progress_dir))
            )
        if options.position_metric:
            metric_cols = alias_columns(
                position="unix_micros(max(_metadata.file_modification_time))"
            )
            observed_df = df.select("*", "_metadata").observe(
                options.position_metric, *metric_cols
            )
            df = observed_df.drop("_metadata")
        if options.min_tasks:
            df = df.repartition(
                options.min_tasks, *(c for c in columns if c.endswith("_id"))
            )
        return df

    def claim(self, spark: SparkSession, writer: str) -> None:
        """Register ``writer`` as the folder's only writer.

        Batches from another writer would be mistaken for retries and skipped.
        """
        if Folder(spark, self.path).remember("_writer", lambda: writer) != writer:
            raise ValueError(
                f"{self.path} was filled by another job or checkpoint; use a new folder"
            )

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Append ``msg_key``, ``msg_value`` and, if present, ``msg_partition`` as one batch.

        The other columns are stored alongside the message, so that ``read`` can return typed rows
        without parsing any JSON.
        """
        partition_exprs = (
            {"partition": "msg_partition"}
            if "msg_partition" in messages_df.columns
            else {}
        )
        first_id = self._first_free_id(messages_df.sparkSession, batch_id)
        row_index_expr = "monotonically_increasing_id() % shiftleft(1L, 33)"
        id_offset_expr = f"{row_index_expr} * {_TASKS_PER_BATCH} + spark_partition_id()"
        records_df = messages_df.select(
            *alias_columns(
                record_id=f"{first_id}L + {id_offset_expr}",
                msg_partition=partition_exprs.get("partition", "0"),
                msg_time="current_timestamp()",
                msg_key="binary(msg_key)",
                msg_value="binary(msg_value)",
                **partition_exprs,
            ),
            *(name for name in messages_df.columns if name not in MESSAGE_COLUMNS),
        )
        append_batch(records_df, self.path, batch_id, split_by=list(partition_exprs))

    def _first_free_id(self, spark: SparkSession, batch_id: int) -> int:
        """Return the next record ID after all earlier batches, so IDs increase in arrival order."""
        folder = Folder(spark, self.path)
        prev_batch_id = next(
            (n for n in reversed(range(batch_id)) if folder.exists(f"batch={n}")), None
        )
        if prev_batch_id is None:
            return 0
        prev_batch = FolderTopic(f"{folder.path}/batch={prev_batch_id}")

        def compute_next_id() -> str:
            (max_id,) = prev_batch.read(spark).selectExpr("max(record_id)").first()
            return str(
                self._first_free_id(spark, prev_batch_id)
                if max_id is None
                else max_id + 1
            )

        return int(Folder(spark, prev_batch.path).remember("_next_id", compute_next_id))

    def _location(self, spark: SparkSession) -> str:
        folder = Folder(spark, self.path)
        if not folder.exists():
            raise FileNotFoundError(f"there is no topic at {self.path}")
        # The file stream source rejects a single file, but accepts a glob matching only that file.
        parent, slash, name = folder.path.rpartition("/")
        return f"{parent}{slash}{{{name}}}" if folder.is_file else folder.path

    def _files_at_first_start(
        self, spark: SparkSession, progress_dir: str
    ) -> list[str]:
        """Return the files to skip when starting from "latest".

        The list is persisted on first start so that a restart does not skip newer files.
        """

        def list_existing_files() -> str:
            return "\n".join(
                re.sub(_URI_PREFIX, "", uri) for uri in self.read(spark).inputFiles()
            )

        manifest_name = f"attached-{crc32(self.path.encode()):08x}"
        return (
            Folder(spark, progress_dir)
            .remember(manifest_name, list_existing_files)
            .splitlines()
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Publishing to it is at-least-once."""

    servers: str
    name: str

    def read(self, spark: SparkSession, columns: Fields = MESSAGE_COLUMNS) -> DataFrame:
        """Read the topic's current contents as a batch DataFrame."""
        reader = spark.read.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        )
        return from_kafka_records(reader.option("subscribe", self.name).load(), columns)

    def stream(
        self, spark: SparkSession, columns: Fields, options: ReadOptions
    ) -> DataFrame:
        """Read the topic as a stream."""
        records_df = (
            spark.readStream.format("kafka")
            .options(**self.source_options(options))
            .load()
        )
        if options.position_metric:
            metric_cols = alias_columns(position="unix_micros(max(`timestamp`))")
            records_df = records_df.observe(options.position_metric, *metric_cols)
        return from_kafka_records(records_df, columns)

    def next_unread_options(
        self, offsets: Iterable[tuple[dict, dict]]
    ) -> dict[str, str] | None:
        """Build options to peek at each lagging partition's next messages; None if none lags.

        ``offsets`` holds the consumed and latest available offsets for each source of a query.
        """
        peek_ranges = {
            partition: (
                start,
                min(latest[self.name][partition], start + _MAX_PEEK_OFFSETS),
            )
            for consumed, latest in offsets
            for partition, start in consumed.get(self.name, {}).items()
            if start < latest[self.name][partition]
        }
        if not peek_ranges:
            return None
        start_offsets, end_offsets = (
            {p: bounds[i] for p, bounds in peek_ranges.items()} for i in (0, 1)
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "assign": json.dumps(
                {self.name: [int(partition) for partition in peek_ranges]}
            ),
            "startingOffsets": json.dumps({self.name: start_offsets}),
            "endingOffsets": json.dumps({self.name: end_offsets}),
        }

    def source_options(self, options: ReadOptions) -> dict[str, object]:
        """Convert ``options`` to Kafka connector options."""
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": options.start,
            "maxOffsetsPerTrigger": options.max_per_batch,
            "minPartitions": options.min_tasks,
            "failOnDataLoss": not options.tolerate_data_loss,
        }
        return {key: value for key, value in kafka_options.items() if value is not None}

    def claim(self, spark: SparkSession, writer: str) -> None:
        """Do nothing, since a Kafka topic supports multiple writers."""

    def publish(self, messages_df: DataFrame, batch_id: int) -> None:
        """Publish one batch with its ID in a header, so consumers can detect duplicates."""
        writer = to_kafka_records(messages_df, batch_id).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", self.name
        ).save()


def open_topic(address: str) -> FolderTopic | KafkaTopic:
    """Parse ``address`` and return the corresponding folder or Kafka topic."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderTopic(address)
    servers, _, name = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {_KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaTopic(servers, name)


def from_kafka_records(records_df: DataFrame, columns: Fields) -> DataFrame:
    """Convert Kafka records to the message or frame schema, with IDs increasing per partition."""
    record_id_expr = f"shiftleft(`offset`, {_KAFKA_PARTITION_BITS}) + `partition`"
    if MESSAGE_COLUMNS.keys() <= columns.keys():
        extra_fields = {
            name: dtype
            for name, dtype in columns.items()
            if name not in MESSAGE_COLUMNS
        }
        return records_df.select(
            *alias_columns(
                record_id=record_id_expr,
                msg_partition="`partition`",
                msg_time="`timestamp`",
                msg_key="key",
                msg_value="value",
                **{
                    name: f"cast(NULL AS {dtype})"
                    for name, dtype in extra_fields.items()
                },
            )
        )
    if columns == FRAME_COLUMNS:
        return records_df.select(
            *alias_columns(
                frame_id=record_id_expr,
                received_at="`timestamp`",
                payload="string(value)",
            )
        )
    raise ValueError("Kafka carries only JSON messages or frames")


def to_kafka_records(messages_df: DataFrame, batch_id: int) -> DataFrame:
    """Convert messages to the Kafka sink schema. Kafka partitions by key if no partition is set."""
    headers_expr = f"array(named_struct('key', 'batch', 'value', binary('{batch_id}')))"
    columns = {"key": "msg_key", "value": "msg_value", "headers": headers_expr}
    if "msg_partition" in messages_df.columns:
        columns["partition"] = "msg_partition"
    return messages_df.select(*alias_columns(**columns))
