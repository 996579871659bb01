"""Deduplicate, enrich and gap-fill the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY
from tickengine.operators.heartbeats import generate_missing_heartbeats
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.previous_close import get_previous_closes, with_price_change
from tickengine.operators.ticks import filter_real_ticks, filter_valid_ticks
from tickengine.sources.scratch import resolve_output_folder
from tickengine.sources.tables import read_table, write_table


def dedupe_trades(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the archive with heartbeats, duplicate rows and redelivered trades removed."""
    trades = deduplicate_trades(filter_real_ticks(read_table(spark, data_dir, "ticks")))
    return write_table(trades, f"{resolve_output_folder(spark, output_dir)}/trades")


def deduplicate_trades(ticks: DataFrame) -> DataFrame:
    """Return the first occurrence of each trade, with its row count and delivery count.

    The deduplication key is symbol, time and serial. If the serial is null, ``tick_id`` is used.
    """
    value_cols = ["price", "size", "volume", "received_at"]
    trades = ticks.groupBy(
        "symbol",
        "tick_time",
        "serial",
        *alias_columns(unnumbered="IF(serial IS NULL, tick_id, NULL)"),
    ).agg(
        *alias_columns(
            **{column: f"min_by({column}, tick_id)" for column in value_cols},
            copy_count="count(*)",
            delivery_count="count(DISTINCT tick_id)",
            tick_id="min(tick_id)",
        )
    )
    return trades.select(
        "tick_id",
        "symbol",
        "tick_time",
        "serial",
        *value_cols,
        "copy_count",
        "delivery_count",
    )


def enrich_reference_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each real tick's price change from the reference previous close, not the feed's."""
    ticks = filter_real_ticks(read_table(spark, data_dir, "ticks"))
    return compute_changes_from_close(
        ticks, read_table(spark, data_dir, "reference_prices")
    )


def compute_changes_from_close(
    ticks: DataFrame, reference_prices: DataFrame
) -> DataFrame:
    """Compute the percent change per ``tick_id``; ``used_default`` flags a missing close."""
    distinct_ticks = ticks.select(
        "tick_id", *SYMBOL_DAY_KEY, "tick_time", "price"
    ).distinct()
    joined = SkewAwareLookup(
        get_previous_closes(reference_prices), SYMBOL_DAY_KEY
    ).join(distinct_ticks)
    return with_price_change(joined, "price").select(
        "tick_id",
        "symbol",
        "tick_time",
        "price",
        "yesterday_price",
        "used_default",
        "price_change_percentage",
    )


def fill_quiet_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the heartbeats missing from the archive, so that every second yields a bar.

    One is generated for each second with no ticks between a symbol's first and last trade of a day.
    """
    heartbeats = generate_missing_heartbeats(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )
    return heartbeats.select(
        "symbol",
        "tick_time",
        "type",
        "serial",
        "price",
        "size",
        "volume",
        "yesterday_price",
    )
