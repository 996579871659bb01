"""Append-only state tables, partitioned so that per-batch cost does not grow with table size.

They back results that arbitrarily late messages can update, which would require unbounded state in
Spark's state store. Reads return the rows written before a given batch, so a retried batch sees
the same data as its first attempt.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns
from tickengine.operators.latest import get_latest_per_key
from tickengine.sources.files import Folder
from tickengine.sources.stores import PartitionedStore

PERIOD_SECONDS = 600
BATCHES_PER_SNAPSHOT = 32


def append_and_get_history(
    rows: DataFrame, path: str, batch_id: int, reach: int = 0
) -> DataFrame:
    """Append ``rows`` to a table and return nearby rows from earlier batches.

    The result has every row with the same ``symbol`` and a ``start_time`` within ``reach`` seconds
    of an input row. A nonzero ``reach`` may also return some rows outside that range. The table is
    partitioned into ten-minute periods, and only the partitions in range are listed and read.
    """
    epoch_second = "unix_seconds(start_time)"
    rows_with_period = with_columns(
        rows, period=f"floor({epoch_second} / {PERIOD_SECONDS})"
    )
    table = PartitionedStore(
        rows.sparkSession, path, rows_with_period.schema, ["period"]
    )
    table.append(rows_with_period, batch_id)

    def explode_buckets(bucket_seconds: int) -> str:
        first, last = (
            f"floor(({epoch_second} + {offset}) / {bucket_seconds})"
            for offset in (-reach, reach)
        )
        return f"explode(sequence({first}, {last}))"

    periods = table.parts_of(
        rows.selectExpr(f"{explode_buckets(PERIOD_SECONDS)} AS period")
    )
    history = with_columns(
        table.read(periods, before=batch_id),
        near=f"floor({epoch_second} / {reach + 1})",
    )
    affected_keys = rows.selectExpr(
        "symbol", f"{explode_buckets(reach + 1)} AS near"
    ).distinct()
    return history.join(affected_keys, ["symbol", "near"], "left_semi").selectExpr(
        *rows.columns
    )


class KeyedTable:
    """An upsert table with one current row per ``key``, optionally partitioned by ``trade_date``.

    Each batch writes only its changed rows. A new generation periodically starts with a full
    snapshot, so readers need only the latest generation and retention can delete older ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        daily: bool = True,
    ):
        self._folder = Folder(spark, path)
        self._key = list(key)
        self._daily = daily
        self._days = PartitionedStore(spark, path, schema)
        partition_columns = ["trade_date", "generation"] if daily else ["generation"]
        self._store = PartitionedStore(
            spark, path, f"{schema}, generation bigint", partition_columns
        )

    def days_of(self, rows: DataFrame) -> list[str]:
        """Return the ``trade_date`` partitions that ``rows`` belong to."""
        return self._days.parts_of(rows)

    def read(self, days: Sequence[str] = ("",), before: int | None = None) -> DataFrame:
        """Read the latest row per key, optionally using only batches earlier than ``before``."""
        latest_partitions = [
            partition
            for day in days
            if (partition := self._newest_generation(day, before))
        ]
        changelog = self._store.read_log(latest_partitions, before).drop("generation")
        value_columns = [
            name for name in changelog.columns if name not in [*self._key, "revision"]
        ]
        return get_latest_per_key(changelog, self._key, "revision", value_columns)

    def update(
        self, updates: DataFrame, batch_id: int, days: Sequence[str] = ("",)
    ) -> None:
        """Upsert ``updates``, whose rows must belong to the given ``days``."""
        generation = batch_id // BATCHES_PER_SNAPSHOT
        days_to_snapshot = [
            day
            for day in days
            if not self._store.parts([self._part(day, generation)], batch_id)
        ]
        unchanged = self.read(days_to_snapshot, batch_id).join(
            updates, self._key, "left_anti"
        )
        rows = updates.selectExpr(*unchanged.columns).union(unchanged)
        self._store.append(with_columns(rows, generation=f"{generation}L"), batch_id)

    def _part(self, day: str, generation: int) -> str:
        return f"{day}/{generation}" if self._daily else str(generation)

    def _newest_generation(self, day: str, before: int | None) -> str | None:
        def iter_candidate_generations() -> Iterator[int]:
            if before is not None:
                yield before // BATCHES_PER_SNAPSHOT
            names = self._folder.glob(
                f"trade_date={day}/generation=*" if day else "generation=*"
            )
            yield from sorted(
                (int(name.rpartition("=")[2]) for name in names), reverse=True
            )

        partitions = (
            self._part(day, generation) for generation in iter_candidate_generations()
        )
        return next(
            (
                partition
                for partition in partitions
                if self._store.parts([partition], before)
            ),
            None,
        )
