"""Repair stores that were written one micro-batch at a time.

A job that aggregates each micro-batch independently writes partial aggregates whenever a second or
window spans a batch boundary, and writes duplicates when it replays a batch after a crash.
The repaired stores retain every column of their source tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import all_not_null, with_columns, alias_columns
from tickengine.functions.market_time import market_date, plus_seconds
from tickengine.functions.prices import percent_change, ratio_or_zero, round_to_cents
from tickengine.operators.asof import first_and_last_in_window
from tickengine.operators.averages import AVERAGE_KEY, SMA_VALUE
from tickengine.operators.bars import BAR_KEY, REAL_OR_FILLED, drop_bars_with_null_keys
from tickengine.schemas import (
    AVERAGE_TYPE,
    BAR_FIELDS,
    BAR_TYPE,
    STORED_AVERAGE_FIELDS,
    Fields,
)
from tickengine.sources.scratch import resolve_output_folder
from tickengine.sources.stores import overwrite_day_partitions
from tickengine.sources.tables import read_table

# Expressions used to fill nulls in the average store, by column.
_BACKFILL_EXPRS = {
    "sma_value": round_to_cents(SMA_VALUE),
    "data_count": "real_data_count + filled_data_count",
    "first_in_window": "first_inside",
    "last_in_window": "last_inside",
}


def merge_split_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the bar store with one bar per symbol and second."""
    merged_bars = merge_partial_bars(read_table(spark, data_dir, "stored_bars"))
    written_bars = _store(
        merged_bars, f"{resolve_output_folder(spark, output_dir)}/bars"
    )
    return written_bars.drop(
        "bar_id", "emitted_at", "type", "end_time", "price_change_percentage"
    )


def merge_partial_bars(stored_bars: DataFrame) -> DataFrame:
    """Deduplicate partial bars and merge them per symbol and second, weighting prices by size."""
    latest_aggs = {"bar_id": "max(bar_id)", "emitted_at": "max(emitted_at)"}
    partial_bars = _pieces(
        drop_bars_with_null_keys(stored_bars), BAR_FIELDS, **latest_aggs
    )
    turnover = _sum_or_zero_expr("vwap_price_per_sec * size_per_sec")
    bars = partial_bars.groupBy(*BAR_KEY).agg(
        *alias_columns(
            **_count_agg_exprs(),
            size_per_sec=_sum_or_zero_expr("size_per_sec"),
            vwap_price_per_sec=ratio_or_zero(
                turnover, _sum_or_zero_expr("size_per_sec")
            ),
            volume_till_now="max(volume_till_now)",
            last_data_time="max(last_data_time)",
            yesterday_price="max_by(yesterday_price, IF(yesterday_price IS NULL, NULL, bar_id))",
            **latest_aggs,
        )
    )
    return with_columns(
        bars,
        real_or_filled=REAL_OR_FILLED,
        type=f"'{BAR_TYPE}'",
        end_time=plus_seconds("start_time", 1),
        price_change_percentage=round_to_cents(
            percent_change("vwap_price_per_sec", "yesterday_price")
        ),
    )


def merge_split_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the average store with one average per window."""
    merged_averages = merge_partial_averages(
        read_table(spark, data_dir, "stored_averages")
    )
    written_averages = _store(
        merged_averages, f"{resolve_output_folder(spark, output_dir)}/averages"
    )
    return written_averages.drop(
        "average_id", "first_in_window", "last_in_window", "type", "sma_5", "data_count"
    )


def merge_partial_averages(stored_averages: DataFrame) -> DataFrame:
    """Compute one average per window from partial sums and counts, not by averaging averages."""
    keyed_averages = stored_averages.filter(all_not_null(*AVERAGE_KEY))
    latest_aggs = {"average_id": "max(average_id)", "emitted_at": "max(emitted_at)"}
    partial_averages = _pieces(keyed_averages, STORED_AVERAGE_FIELDS, **latest_aggs)
    has_sum_and_count = all_not_null("sum_of_vwap", "count_of_vwap")
    averages = partial_averages.groupBy(*AVERAGE_KEY).agg(
        *alias_columns(
            end_time="max(end_time)",
            **latest_aggs,
            first_in_window="min(first_in_window)",
            last_in_window="max(last_in_window)",
            **_count_agg_exprs(),
            sum_of_vwap=_sum_or_zero_expr(
                f"IF({has_sum_and_count}, sum_of_vwap, NULL)"
            ),
            count_of_vwap=_sum_or_zero_expr(
                f"IF({has_sum_and_count}, count_of_vwap, NULL)"
            ),
        )
    )
    return with_columns(
        averages,
        sma_value=_BACKFILL_EXPRS["sma_value"],
        sma_5=_BACKFILL_EXPRS["sma_value"],
        data_count=_BACKFILL_EXPRS["data_count"],
        type=f"'{AVERAGE_TYPE}'",
    )


def fill_empty_average_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the average store, backfilling null SMA values, bar counts and bar times."""
    backfilled_averages = fill_average_nulls(
        read_table(spark, data_dir, "stored_averages"),
        read_table(spark, data_dir, "stored_bars"),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/averages"
    written_averages = _store(
        with_columns(backfilled_averages, sma_5="sma_value"), path
    )
    return written_averages.select(
        "average_id", *AVERAGE_KEY, *_BACKFILL_EXPRS, "filled_columns"
    )


def fill_average_nulls(stored_averages: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Backfill nulls in the stored averages, preserving every row and all non-null values.

    ``filled_columns`` holds the number of values filled in each row.
    """
    windows = stored_averages.filter(all_not_null("symbol", "start_time", "end_time"))
    bar_time_bounds = first_and_last_in_window(
        with_columns(windows, id="average_id"),
        with_columns(drop_bars_with_null_keys(stored_bars), instant="start_time"),
    ).withColumnRenamed("id", "average_id")
    filled_flags = [
        f"int({column} IS NULL AND ({fill_expr}) IS NOT NULL)"
        for column, fill_expr in _BACKFILL_EXPRS.items()
    ]
    return with_columns(
        stored_averages.withColumnRenamed("sma_5", "sma_value").join(
            bar_time_bounds, "average_id", "left"
        ),
        **{
            column: f"coalesce({column}, {fill_expr})"
            for column, fill_expr in _BACKFILL_EXPRS.items()
        },
        filled_columns=" + ".join(filled_flags),
    ).drop("first_inside", "last_inside")


def _pieces(df: DataFrame, fields: Fields, **kept: str) -> DataFrame:
    """Deduplicate replayed partial aggregates, which differ only in id and ``emitted_at``."""
    dedup_columns = [name for name in fields if name != "emitted_at"]
    return df.groupBy(*dedup_columns).agg(*alias_columns(replays="count(*)", **kept))


def _count_agg_exprs() -> dict[str, str]:
    return {
        "row_count": "sum(replays)",
        "piece_count": "count(*)",
        "real_data_count": _sum_or_zero_expr("real_data_count"),
        "filled_data_count": _sum_or_zero_expr("filled_data_count"),
    }


def _sum_or_zero_expr(value_expr: str) -> str:
    return f"coalesce(sum({value_expr}), 0)"


def _store(df: DataFrame, path: str) -> DataFrame:
    return overwrite_day_partitions(
        with_columns(df, trade_date=market_date("start_time")), path
    ).drop("trade_date")
