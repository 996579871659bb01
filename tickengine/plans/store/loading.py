"""Update the daily stores by upserting new messages or backfilling days from the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns
from tickengine.functions.market_time import market_date
from tickengine.operators.bars import BAR_KEY, aggregate_ticks_to_bars
from tickengine.operators.messages import decode_bars
from tickengine.operators.ticks import filter_valid_ticks
from tickengine.operators.upsert import UPSERT_ACTION, UpsertRule
from tickengine.schemas import BAR_FIELDS, BAR_TYPE
from tickengine.sources.scratch import cached, resolve_output_folder
from tickengine.sources.stores import PartitionedStore, append_batch, get_next_batch_id
from tickengine.sources.tables import read_repartitioned, read_table

BAR_UPSERT = UpsertRule(
    BAR_FIELDS, BAR_KEY, ("emitted_at",), aliases={"bar_id": "source_id"}
)


def upsert_bars_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the bar topic into the bar store, keeping the last bar emitted per symbol and second.

    Only days with incoming messages are rewritten. Rows with a null key are quarantined.
    """
    output_path = resolve_output_folder(spark, output_dir)
    store = BAR_UPSERT.store(spark, f"{output_path}/bars")
    quarantine_path = f"{output_path}/keyless"
    BAR_UPSERT.load(
        store, read_table(spark, data_dir, "stored_bars"), "bar_id", quarantine_path
    )
    decoded_messages = decode_bars(read_repartitioned(spark, data_dir, "bar_messages"))
    with cached(BAR_UPSERT.from_messages(decoded_messages)) as updates:
        BAR_UPSERT.merge(store, updates)
        append_batch(
            BAR_UPSERT.keyless(updates),
            quarantine_path,
            get_next_batch_id(spark, quarantine_path),
        )
    return store.read().selectExpr(
        *BAR_KEY,
        "trade_date",
        f"{UPSERT_ACTION} AS action",
        "emitted_at",
        "real_data_count",
        "filled_data_count",
        "real_or_filled",
        "vwap_price_per_sec",
        "size_per_sec",
        "volume_till_now",
        "yesterday_price",
        "price_change_percentage",
    )


def backfill_store_from_ticks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild bars from the tick archive and overwrite the days it covers in the bar store."""
    trade_date_expr = market_date("start_time")
    stored_bars = with_columns(
        read_table(spark, data_dir, "stored_bars"),
        origin="'stored'",
        trade_date=trade_date_expr,
    )
    rebuilt_bars = with_columns(
        aggregate_ticks_to_bars(
            filter_valid_ticks(read_table(spark, data_dir, "ticks")), "tick_id"
        ),
        # Readers deduplicate by highest id, so a rebuilt bar needs one even with no duplicates.
        bar_id="xxhash64(symbol, start_time)",
        type=f"'{BAR_TYPE}'",
        emitted_at="timestamp(NULL)",
        origin="'rebuilt'",
        trade_date=trade_date_expr,
    )
    store = PartitionedStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/bars", stored_bars.schema
    )
    store.load_once(stored_bars)
    store.write(rebuilt_bars)
    return store.read().selectExpr(
        "IF(origin = 'stored', bar_id, NULL) AS bar_id",
        "origin",
        "trade_date",
        *BAR_KEY,
        "real_data_count",
        "filled_data_count",
        "size_per_sec",
        "vwap_price_per_sec",
    )
