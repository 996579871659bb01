"""Persist the bar and average topics to stores partitioned by market date."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import daily_table_name, market_date
from tickengine.operators.averages import AVERAGE_KEY
from tickengine.operators.messages import IS_DECODED, decode_averages, decode_bars
from tickengine.operators.upsert import UPSERT_ACTION, UpsertRule
from tickengine.schemas import (
    AVERAGE_FIELDS,
    AVERAGE_TABLE_PREFIX,
    BAR_FIELDS,
    BAR_TABLE_PREFIX,
    STORED_TO_MESSAGE_NAMES,
    MESSAGE_TO_STORED_NAMES,
    Fields,
    to_ddl,
)
from tickengine.sources.database import (
    INSERT_GROUP_SIZE,
    Database,
    reject_reason_expr,
    downcast_columns,
)
from tickengine.sources.scratch import cached
from tickengine.sources.stores import PartitionedStore, append_batch
from tickengine.sources.tables import read_table
from tickengine.streaming.history import PERIOD_SECONDS
from tickengine.streaming.intake import for_each_valid_batch, read_stream
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings

# Metadata columns stored alongside the message fields.
STORE_METADATA_FIELDS = {
    "record_id": "bigint",
    "trade_date": "date",
    "table_name": "string",
}

_BAR_COUNT = "coalesce(real_data_count, 0) + coalesce(filled_data_count, 0)"
AVERAGE_UPSERT = UpsertRule(
    AVERAGE_FIELDS,
    AVERAGE_KEY,
    precedence=(_BAR_COUNT, "emitted_at"),
    aliases={"average_id": "source_id", **STORED_TO_MESSAGE_NAMES},
    period_seconds=PERIOD_SECONDS,
)


@dataclass(frozen=True)
class DailyLayout:
    """Storage layout that maps message ``fields`` to the column names downstream jobs expect."""

    fields: Fields
    table_prefix: str
    stored_names: Mapping[str, str]

    def store(self, spark: SparkSession, path: str) -> PartitionedStore:
        """Return the partitioned store at ``path`` with this layout's schema."""
        columns = {**STORE_METADATA_FIELDS, **self.fields}
        return PartitionedStore(
            spark,
            path,
            to_ddl({self.stored_names.get(c, c): columns[c] for c in columns}),
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read all rows from the store at ``path``, restoring the message field names."""
        message_names = {
            stored_name: name for name, stored_name in self.stored_names.items()
        }
        return self.store(spark, path).read().withColumnsRenamed(message_names)


DAILY_BARS = DailyLayout(BAR_FIELDS, BAR_TABLE_PREFIX, {"record_id": "bar_id"})
DAILY_AVERAGES = DailyLayout(
    AVERAGE_FIELDS,
    AVERAGE_TABLE_PREFIX,
    {"record_id": "average_id", **MESSAGE_TO_STORED_NAMES},
)


def bar_store_job(
    spark: SparkSession,
    settings: StreamSettings,
    jdbc_url: str | None = None,
    insert_group_size: int = INSERT_GROUP_SIZE,
) -> StreamJob:
    """Build a job that appends each decodable bar message to the partition for its start date.

    The sink can be read as the ``stored_bars`` table. If ``jdbc_url`` is set, rows that conform to
    the database schema are also inserted into the corresponding daily table.
    """
    database = Database(jdbc_url, insert_group_size) if jdbc_url else None
    bars = decode_bars(read_stream(spark, settings))
    return _create_daily_store_job(bars, DAILY_BARS, settings, database)


def store_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar topic into an empty daily store and return the stored rows."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    bar_store_job(spark, settings).run()
    return DAILY_BARS.read(spark, settings.sink)


def average_store_job(
    spark: SparkSession,
    settings: StreamSettings,
    jdbc_url: str | None = None,
    insert_group_size: int = INSERT_GROUP_SIZE,
) -> StreamJob:
    """Build a job like ``bar_store_job`` for average messages in the current or legacy schema."""
    database = Database(jdbc_url, insert_group_size) if jdbc_url else None
    averages = decode_averages(read_stream(spark, settings))
    return _create_daily_store_job(averages, DAILY_AVERAGES, settings, database)


def store_averages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the average topic into an empty daily store and return the stored rows."""
    settings = build_replay_settings(spark, data_dir, "ma_messages")
    average_store_job(spark, settings).run()
    return DAILY_AVERAGES.read(spark, settings.sink)


def average_upsert_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Build a job that upserts the average topic, keeping the row with the most bars per window.

    Each batch rewrites only the affected ten-minute partitions and removes superseded versions
    written earlier in this run. Rows with a missing key are written to the rejects folder.
    """
    store = AVERAGE_UPSERT.store(spark, settings.sink)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Cleanup lags by one batch to give readers time to finish with superseded versions.
            store.remove_own_superseded()
            AVERAGE_UPSERT.merge(store, batch_df)
            append_batch(
                AVERAGE_UPSERT.keyless(batch_df), settings.rejects_folder, batch_id
            )

    updates = AVERAGE_UPSERT.from_messages(
        decode_averages(read_stream(spark, settings))
    )
    writers = {"merge": updates.writeStream.foreachBatch(upsert_batch)}
    return StreamJob(spark, settings, writers, default_trigger_seconds=300)


def upsert_averages_into_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the existing averages, upsert the average topic and return the resulting rows."""
    settings = build_replay_settings(spark, data_dir, "ma_messages")
    existing_df = read_table(spark, data_dir, "stored_averages").withColumnsRenamed(
        STORED_TO_MESSAGE_NAMES
    )
    store = AVERAGE_UPSERT.store(spark, settings.sink)
    AVERAGE_UPSERT.load(store, existing_df, "average_id", settings.rejects_folder)
    average_upsert_job(spark, settings).run()
    return store.read().selectExpr(
        *AVERAGE_KEY,
        "trade_date",
        f"{UPSERT_ACTION} AS action",
        "emitted_at",
        f"{_BAR_COUNT} AS bar_count",
        "sum_of_vwap",
        "count_of_vwap",
    )


def _create_daily_store_job(
    decoded_df: DataFrame,
    layout: DailyLayout,
    settings: StreamSettings,
    database: Database | None,
) -> StreamJob:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = layout.store(batch_df.sparkSession, settings.sink)
        store.append(batch_df.withColumnsRenamed(layout.stored_names), batch_id)
        if database:
            valid_df = downcast_columns(
                batch_df.filter("misfit IS NULL"), layout.fields
            )
            database.insert_missing(valid_df, layout.fields)

    date_expr = market_date("start_time")
    df = with_columns(
        decoded_df,
        trade_date=date_expr,
        table_name=daily_table_name(layout.table_prefix, date_expr),
    )
    if database:
        flagged_df = with_columns(
            df, misfit=f"IF({IS_DECODED}, {reject_reason_expr(layout.fields)}, NULL)"
        )
        df = flagged_df.observe("database", *alias_columns(misfits="count(misfit)"))
    writer = for_each_valid_batch(df, "messages", settings, write_batch)
    return StreamJob(decoded_df.sparkSession, settings, {"store": writer})
