"""Upsert messages into a date-partitioned store with one row per key."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import all_not_null, with_columns, alias_columns
from tickengine.functions.market_time import DAY, market_date, period_start
from tickengine.schemas import Fields, to_ddl
from tickengine.sources.stores import PartitionedStore, append_batch

# The net effect of upserts on a key since the initial load.
UPSERT_ACTION = "CASE WHEN NOT was_stored THEN 'inserted' WHEN is_message THEN 'updated' ELSE 'kept' END"

_METADATA_COLUMNS = {
    "trade_date": "date",
    "period": "bigint",
    "source_id": "bigint",
    "is_message": "boolean",
    "was_stored": "boolean",
}
# Orders the initial load's rejected rows before those of any micro-batch.
_INITIAL_LOAD_BATCH_ID = -1


@dataclass(frozen=True)
class UpsertRule:
    """Conflict resolution rule that selects the row to keep for each key.

    The highest ``precedence`` wins, with nulls lowest. Ties go to messages over stored rows, then
    to the highest id. These values are stored with the selected row, so upserts are idempotent and
    independent of message order and batching.

    ``aliases`` duplicates columns under the names that downstream readers expect. Each day is
    partitioned into periods of ``period_seconds``, and a merge rewrites only affected partitions.
    """

    fields: Fields
    key: tuple[str, ...]
    precedence: tuple[str, ...]
    aliases: Mapping[str, str]
    period_seconds: int = DAY

    def store(self, spark: SparkSession, path: str) -> PartitionedStore:
        """Return this rule's target store at ``path``."""
        columns = {**self.fields, **_METADATA_COLUMNS}
        columns |= {alias: columns[name] for alias, name in self.aliases.items()}
        partition_cols = (
            ["trade_date", "period"] if self.period_seconds < DAY else ["trade_date"]
        )
        return PartitionedStore(spark, path, to_ddl(columns), partition_cols)

    def load(
        self, store: PartitionedStore, rows: DataFrame, row_id: str, rejects: str
    ) -> None:
        """Initialize a store from an existing table, writing rows with null keys to ``rejects``."""
        existing = self._candidates(
            rows, source_id=row_id, is_message="false", was_stored="true"
        )
        append_batch(self.keyless(existing), rejects, _INITIAL_LOAD_BATCH_ID)
        store.load_once(self._winners(existing))

    def from_messages(self, rows: DataFrame) -> DataFrame:
        """Convert decoded messages to upsert candidates."""
        return self._candidates(
            rows, source_id="record_id", is_message="true", was_stored="false"
        )

    def keyless(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that cannot be upserted because a key column is null."""
        return candidates.filter(f"NOT {all_not_null(*self.key)}")

    def merge(self, store: PartitionedStore, candidates: DataFrame) -> None:
        """Upsert ``candidates`` into ``store``, reading and rewriting only affected partitions."""
        partitions = store.parts_of(candidates.filter(all_not_null(*self.key)))
        if partitions:
            existing = store.read(partitions).drop(*self.aliases)
            store.write(self._winners(candidates.unionByName(existing)))

    def _winners(self, candidates: DataFrame) -> DataFrame:
        value_cols = [name for name in self.fields if name not in self.key]
        row_struct = f"struct({', '.join(value_cols)}, source_id, is_message)"
        sort_key = f"struct({', '.join(self.precedence)}, is_message, source_id)"
        deduplicated = (
            candidates.filter(all_not_null(*self.key))
            .groupBy(*self.key, "trade_date", "period")
            .agg(
                *alias_columns(
                    winner=f"max_by({row_struct}, {sort_key})",
                    was_stored="bool_or(was_stored)",
                )
            )
            .selectExpr(*self.key, "trade_date", "period", "winner.*", "was_stored")
        )
        return with_columns(deduplicated, **self.aliases)

    def _candidates(self, rows: DataFrame, **source_exprs: str) -> DataFrame:
        period = f"unix_seconds({period_start('start_time', self.period_seconds)})"
        metadata_cols = alias_columns(
            trade_date=market_date("start_time"), period=period, **source_exprs
        )
        return rows.select(*self.fields, *metadata_cols)
