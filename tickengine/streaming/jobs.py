"""Start a job's streaming queries, restart them on failure, and aggregate their metrics."""

import logging
import time
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from threading import Lock
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickengine.session import shuffle_partitions, temporary_conf
from tickengine.sources.files import Folder
from tickengine.sources.topics import FolderTopic, open_topic
from tickengine.streaming.clock import POSITION_METRIC, Clock
from tickengine.streaming.settings import StreamSettings

logger = logging.getLogger(__name__)

_SPARK_STREAMING = "org.apache.spark.sql.execution.streaming"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_PROVIDER = f"{_SPARK_STREAMING}.state.RocksDBStateStoreProvider"

# A query copies the session config at startup, so jobs must start one at a time.
_START_LOCK = Lock()

_POLL_SECONDS = 5
_MAX_BACKOFF_SECONDS = 60
# Approximate files per task in a batch: each task writes up to one file per topic partition.
_FILES_PER_TASK = 8
_LOST_ROWS_MARKER = "lost_rows"


class LostRowsError(RuntimeError):
    """Raised when on-time messages become visible in the topic only after their windows close."""

    def __init__(self, checkpoint: str):
        super().__init__(
            f"the results of {checkpoint} lack messages that were added to its source long after "
            "their arrival time; run the job again with a new checkpoint and sink"
        )


@dataclass(frozen=True)
class StreamJob:
    """The named streaming queries of one job.

    The optional ``clock`` applies to the first query.
    """

    spark: SparkSession
    settings: StreamSettings
    writers: Mapping[str, DataStreamWriter]
    clock: Clock | None = None
    default_trigger_seconds: int = 0
    other_sinks: tuple[str, ...] = ()

    def run(self) -> Counter[str]:
        """Run until the configured stop condition is met, and return this run's metrics."""
        return run_concurrently(self)

    @contextmanager
    def running(self) -> Iterator[list[StreamingQuery]]:
        """Start the job's queries from their checkpoints, yield them, and stop them on exit."""
        settings = self.settings
        checkpoint = Folder(self.spark, self.settings.checkpoint)
        if self.clock and self.clock.has_ended and settings.until != "end_of_input":
            raise ValueError(
                f"{settings.checkpoint} has closed its windows; use a new one"
            )
        if checkpoint.exists(_LOST_ROWS_MARKER) and not settings.tolerate_data_loss:
            raise LostRowsError(settings.checkpoint)
        job_id = checkpoint.remember("id", lambda: uuid4().hex)
        for sink in (settings.sink, *self.other_sinks):
            open_topic(sink).claim(self.spark, job_id)
        with ExitStack() as stack:
            queries = []
            with _START_LOCK, temporary_conf(self.spark, self._conf()):
                for name, writer in self.writers.items():
                    writer.option("checkpointLocation", f"{settings.checkpoint}/{name}")
                    trigger = self._trigger(is_clocked=bool(self.clock) and not queries)
                    queries.append(writer.trigger(**trigger).start())
                    stack.callback(queries[-1].stop)
            if self.clock:
                stack.enter_context(self.clock.keeping(queries[0], settings.until))
            yield queries

    def report_lost_rows(self) -> None:
        """Raise ``LostRowsError`` now and on every restart, unless data loss is tolerated."""
        if not self.settings.tolerate_data_loss:
            Folder(self.spark, self.settings.checkpoint).create(_LOST_ROWS_MARKER)
            raise LostRowsError(self.settings.checkpoint)

    def _trigger(self, is_clocked: bool) -> dict[str, object]:
        if self.settings.until != "stopped":
            # A query with a clock must see clock markers written after startup; the clock stops it.
            return (
                {"processingTime": "0 seconds"}
                if is_clocked
                else {"availableNow": True}
            )
        configured_seconds = self.settings.trigger_seconds
        seconds = (
            self.default_trigger_seconds
            if configured_seconds is None
            else configured_seconds
        )
        return {"processingTime": f"{seconds} seconds"}

    def _conf(self) -> dict[str, str]:
        defaults = {
            STATE_PROVIDER_CONF: ROCKSDB_STATE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        }
        if Folder(self.spark, self.settings.checkpoint).is_mounted:
            # On mounted file systems, the default manager spawns several processes per file rename.
            defaults["spark.sql.streaming.checkpointFileManagerClass"] = (
                f"{_SPARK_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
            )
        emits_on_watermark = bool(self.clock and self.clock.closing_time)
        return {
            **{key: self.spark.conf.get(key, value) for key, value in defaults.items()},
            # Merge sessions within each partition first, so a hot symbol shuffles only a few rows.
            "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
            # No-data micro-batches are only worth running if they can emit buffered rows.
            "spark.sql.streaming.noDataMicroBatches.enabled": str(emits_on_watermark),
            "spark.sql.streaming.multipleWatermarkPolicy": "min",
            **self.settings.spark_conf,
        }


class JobChain:
    """A pipeline of stages, each with one or more jobs that read the output of earlier stages."""

    def __init__(self, *stages: Sequence[StreamJob]):
        self.stages = stages

    def run(self) -> Counter[str]:
        """Run the stages concurrently if they run until stopped, otherwise sequentially."""
        jobs = [job for stage in self.stages for job in stage]
        if jobs[0].settings.until == "stopped":
            return run_concurrently(*jobs)
        counts = Counter()
        for stage in self.stages:
            counts.update(run_concurrently(*stage))
        return counts


def build_next_stage_settings(
    spark: SparkSession, settings: StreamSettings, name: str, source: str, sink: str
) -> StreamSettings:
    """Build settings for a downstream job that reads an upstream job's entire output.

    Any batch size limit is inherited, and raised if needed to fit a full upstream batch.
    """
    if isinstance(open_topic(source), FolderTopic):
        Folder(spark, source).create()
    num_tasks = int(
        settings.spark_conf.get(
            "spark.sql.shuffle.partitions", shuffle_partitions(spark)
        )
    )
    limit = settings.max_per_batch
    return replace(
        settings,
        source=source,
        sink=sink,
        checkpoint=f"{settings.checkpoint}/{name}",
        rejects=settings.rejects and f"{settings.rejects}_{name}",
        start="earliest",
        max_per_batch=limit and max(limit, _FILES_PER_TASK * num_tasks),
        min_tasks=None,
    )


def run_concurrently(*jobs: StreamJob) -> Counter[str]:
    """Run ``jobs`` until their queries terminate, restarting all from checkpoints on failure."""
    metrics = _ObservedMetrics()
    consecutive_failures = 0
    while True:
        batches_before = metrics.batches
        try:
            with ExitStack() as stack:
                running_jobs = [
                    (job, stack.enter_context(job.running())) for job in jobs
                ]
                metrics.follow(
                    {query: job for job, queries in running_jobs for query in queries}
                )
            return metrics.counts
        except StreamingQueryException:
            consecutive_failures = (
                1 if metrics.batches > batches_before else consecutive_failures + 1
            )
            if consecutive_failures > min(job.settings.retries for job in jobs):
                raise
            logger.exception("a batch failed; trying it again")
            time.sleep(min(2 ** (consecutive_failures - 1), _MAX_BACKOFF_SECONDS))


class _ObservedMetrics:
    """Running totals of the observed metrics from committed batches."""

    def __init__(self) -> None:
        self.counts = Counter()
        self.batches = 0
        self._last_batch = {}

    def follow(self, jobs_by_query: Mapping[StreamingQuery, StreamJob]) -> None:
        """Poll the queries until they terminate, accumulating metrics from their progress."""
        active_queries = list(jobs_by_query)
        while active_queries:
            polled_queries = list(active_queries)
            try:
                active_queries = [
                    query
                    for query in polled_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
            finally:
                for query in polled_queries:
                    self._add_new_batches(query, jobs_by_query[query])

    def _add_new_batches(self, query: StreamingQuery, job: StreamJob) -> None:
        for progress in query.recentProgress:
            is_new = progress.batchId > self._last_batch.get(progress.id, -1)
            if not is_new or "addBatch" not in progress.durationMs:
                continue
            self._last_batch[progress.id] = progress.batchId
            counts = {
                f"{metric_name}_{field_name}": value or 0
                for metric_name, row in progress.observedMetrics.items()
                if not metric_name.startswith(POSITION_METRIC)
                for field_name, value in row.asDict().items()
            }
            if dropped := sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            ):
                counts["dropped_out_of_order"] = dropped
                job.report_lost_rows()
            logger.info("batch %s of %s: %s", progress.batchId, progress.id, counts)
            self.counts.update(counts)
            self.batches += 1
