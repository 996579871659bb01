"""Estimate the earliest arrival time of a stream's unread messages, in epoch microseconds."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickengine.functions.columns import alias_columns
from tickengine.schemas import Fields, arrival_time_column
from tickengine.sources.topics import FolderTopic, KafkaTopic, open_topic


class FolderBacklog:
    """Backlog of a folder topic, which Spark reads by file modification time, not arrival time.

    A file was delayed by the span of arrival times it covers, and a future file may be delayed
    just as long, so each file's earliest arrival time is moved back by that span.
    Like Spark's own file source, this keeps one entry per unread file.
    """

    def __init__(self, spark: SparkSession, topic: FolderTopic, columns: Fields):
        self._spark = spark
        self._topic = topic
        self._columns = columns
        self._earliest_by_writing: dict[int, int] = {}

    def earliest(self, position: int, progress: StreamingQueryProgress) -> int:
        """Estimate the earliest arrival time in the backlog.

        ``position`` is the modification time of the latest file read. That file is included.
        """
        arrivals = self._earliest_by_writing
        arrivals |= self._look_at_files(written_from=max([position, *arrivals]))
        self._earliest_by_writing = {
            mtime: ts for mtime, ts in arrivals.items() if mtime >= position
        }
        return min(self._earliest_by_writing.values(), default=0)

    def _look_at_files(self, written_from: int) -> dict[int, int]:
        mtime_col = "_metadata.file_modification_time"
        arrival_expr = f"unix_micros({arrival_time_column(self._columns)})"
        file_stats_df = (
            self._topic.read(self._spark, self._columns)
            .filter(
                f"{mtime_col} >= timestamp_micros({written_from}) AND {arrival_expr} IS NOT NULL"
            )
            .groupBy(
                "_metadata.file_path",
                *alias_columns(written=f"unix_micros({mtime_col})"),
            )
            .agg(
                *alias_columns(
                    earliest=f"2 * min({arrival_expr}) - max({arrival_expr})"
                )
            )
        )
        return dict(file_stats_df.groupBy("written").min("earliest").collect())


class KafkaBacklog:
    """Backlog of a Kafka topic.

    Each partition is in arrival order, so only its next unread message matters.
    """

    def __init__(self, spark: SparkSession, topic: KafkaTopic):
        self._spark, self._topic = spark, topic

    def earliest(self, position: int, progress: StreamingQueryProgress) -> int:
        """Return the earliest unread arrival time, capped at ``position``.

        ``position`` is the latest arrival time read so far, and is returned if no partition lags.
        """
        sources = json.loads(progress.json)["sources"]
        offsets = [
            (source["endOffset"] or {}, source["latestOffset"]) for source in sources
        ]
        options = self._topic.next_unread_options(offsets)
        if options is None:
            return position
        unread_df = self._spark.read.format("kafka").load(**options)
        return min(
            position,
            unread_df.selectExpr("unix_micros(min(`timestamp`))").first()[0] or 0,
        )


Backlog = FolderBacklog | KafkaBacklog


def open_backlog(spark: SparkSession, address: str, columns: Fields) -> Backlog:
    """Create a backlog tracker for a reader of the topic at ``address``."""
    topic = open_topic(address)
    if isinstance(topic, KafkaTopic):
        return KafkaBacklog(spark, topic)
    return FolderBacklog(spark, topic, columns)
