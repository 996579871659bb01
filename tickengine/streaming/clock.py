"""Watermark control for closing streaming windows and evicting their state.

A message is late if it arrived in the topic too long after its event time. This depends only on the
message, not on micro-batch boundaries, provided Spark's watermark never passes an on-time message.
A standard event-time watermark cannot guarantee this: it follows the fastest partition, and a
single future-dated message advances it.

Each query therefore gets a control stream with no data rows, whose event time is the arrival time
of the earliest unread message. Spark uses the minimum watermark across its inputs, so it waits for
the slowest partition or file, regardless of lag.
"""

import time
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickengine.functions.market_time import MICROS_PER_SECOND
from tickengine.schemas import MESSAGE_COLUMNS, Fields
from tickengine.sources.backlog import Backlog, open_backlog
from tickengine.sources.files import Folder
from tickengine.streaming.intake import read_stream
from tickengine.streaming.settings import StreamSettings, StopCondition

POSITION_METRIC = "position_in_source"

_END_OF_INPUT_MARKER = "end_of_input"
_POLL_SECONDS = 1
# A marker has been read and committed once this many further micro-batches have completed.
_BATCHES_TO_READ_MARKER = 3


def after_every_window() -> int:
    """Return a sentinel timestamp, in epoch microseconds, later than any possible event time."""
    return 10**18


class Clock:
    """Watermark controller for a single query, whose sources are opened through ``read``.

    A query that buffers rows until the watermark passes them supplies ``closing_time``, which
    returns the timestamp (epoch microseconds) to advance the clock to at end of input.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: StreamSettings,
        closing_time: Callable[[], int] | None = None,
    ):
        self.closing_time = closing_time
        self._spark, self._settings = spark, settings
        self._follows: Clock | None = None
        self._folder = Folder(spark, f"{settings.checkpoint}/clock")
        self._marks: DataFrame | None = None
        self._own_marks: deque[tuple[int, str]] = deque()
        self._backlogs: dict[str, Backlog] = {}
        self._positions: dict[str, int] = {}
        self._last_looked: tuple = ()
        self._all_read_before = 0

    @property
    def has_ended(self) -> bool:
        """Whether the end-of-input marker, which permanently closes windows, has been written."""
        return self._folder.exists(_END_OF_INPUT_MARKER)

    def follow(self, upstream: "Clock") -> None:
        """Also wait for the upstream job that writes the source and preserves arrival times."""
        self._follows = upstream

    def read(
        self, columns: Fields = MESSAGE_COLUMNS, source: str | None = None
    ) -> DataFrame:
        """Read ``source`` (the job's source by default) as a stream and track its backlog."""
        metric = f"{POSITION_METRIC}_{len(self._backlogs)}"
        self._backlogs[metric] = open_backlog(
            self._spark, source or self._settings.source, columns
        )
        return read_stream(self._spark, self._settings, columns, source, metric)

    def watermark(self, df: DataFrame, event_time: str) -> DataFrame:
        """Add a watermark on ``event_time`` that never passes an unread on-time message."""
        if self._marks is None:
            self._folder.create()
            self._marks = self._spark.readStream.csv(
                self._folder.path, "micros long, ends boolean"
            )
        marker_time_expr = f"timestamp_micros(micros) AS {event_time}"
        payload_columns = ", ".join(name for name in df.columns if name != event_time)
        packed = df.selectExpr(event_time, f"struct({payload_columns}) AS message")
        lateness = f"{self._settings.lateness_seconds} seconds"
        data_stream, control_stream = (
            stream.withWatermark(event_time, lateness)
            for stream in (
                packed.unionByName(
                    self._marks.filter("ends").selectExpr(marker_time_expr), True
                ),
                self._marks.selectExpr(marker_time_expr),
            )
        )
        # Spark would push a filter below the watermarks, dropping the markers too early.
        drop_markers_expr = "inline(IF(message IS NULL, NULL, array(message)))"
        return data_stream.unionByName(control_stream, True).selectExpr(
            event_time, drop_markers_expr
        )

    @contextmanager
    def keeping(
        self, query: StreamingQuery, stop_condition: StopCondition
    ) -> Iterator[None]:
        """Advance the clock in the background; stop ``query`` on ``stop_condition`` or on exit."""
        with ThreadPoolExecutor(max_workers=2) as pool:
            await_query = (
                query.awaitTermination
                if stop_condition == "stopped"
                else query.processAllAvailable
            )
            clock_future = pool.submit(
                self._keep, query, pool.submit(await_query), stop_condition
            )
            try:
                yield
            finally:
                query.stop()
        clock_future.result()

    def _keep(
        self, query: StreamingQuery, query_future: Future, stop_condition: StopCondition
    ) -> None:
        start_micros = time.time() * MICROS_PER_SECOND
        # Safe to suppress: callers awaiting the query get the failure from the query itself.
        with suppress(StreamingQueryException):
            try:
                while not wait([query_future], _POLL_SECONDS).done:
                    self._advance(query)
                    if (
                        stop_condition == "caught_up"
                        and self._all_read_before > start_micros
                    ):
                        return
                query_future.result()
                if not query.isActive:
                    return
                if stop_condition == "end_of_input":
                    self._end()
                else:
                    self._advance(query)
                query.processAllAvailable()
            finally:
                query.stop()

    def _advance(self, query: StreamingQuery) -> None:
        recent_progress = query.recentProgress
        for progress in recent_progress:
            for metric, observed in progress.observedMetrics.items():
                if metric in self._backlogs and observed.position is not None:
                    self._positions[metric] = observed.position
        upstream_limit = (
            self._follows._all_read_before if self._follows else after_every_window()
        )
        if not (recent_progress and self._positions) or self._last_looked == (
            upstream_limit,
            self._positions,
        ):
            return
        self._last_looked = upstream_limit, dict(self._positions)
        earliest_unread = min(
            backlog.earliest(self._positions.get(metric, 0), recent_progress[-1])
            for metric, backlog in self._backlogs.items()
        )
        clock_micros = min(
            earliest_unread - self._settings.publish_seconds * MICROS_PER_SECOND,
            upstream_limit,
        )
        if clock_micros > self._all_read_before:
            self._all_read_before = clock_micros
            self._mark(clock_micros, query)

    def _mark(self, micros: int, query: StreamingQuery) -> None:
        marker_name = uuid4().hex
        self._folder.write_text(marker_name, f"{micros},false")
        last_batch_id = query.lastProgress.batchId
        self._own_marks.append((last_batch_id, marker_name))
        while self._own_marks[0][0] + _BATCHES_TO_READ_MARKER < last_batch_id:
            self._folder.remove(self._own_marks.popleft()[1])

    def _end(self) -> None:
        self._all_read_before = after_every_window()
        if self.closing_time and not self.has_ended:
            self._folder.write_text(_END_OF_INPUT_MARKER, f"{self.closing_time()},true")
