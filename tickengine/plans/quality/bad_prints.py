"""Detect and quarantine trades with outlier prices (bad prints)."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.operators.clipping import compute_sigma_clip_bounds
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.ticks import filter_trades
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.tables import read_table, write_table

_IS_INLIER = "price BETWEEN low_price AND high_price"


def clip_bad_prints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deviations: float = 4.0,
) -> DataFrame:
    """Quarantine outlier trades and return the daily VWAP computed without them.

    An outlier is more than ``deviations`` standard deviations from its symbol's daily mean price.
    An extreme outlier can mask a smaller one, so clipping repeats until no more trades are dropped.
    """
    daily_stats, outliers = sigma_clip_trades(
        filter_trades(read_table(spark, data_dir, "ticks")), deviations
    )
    write_table(outliers, f"{resolve_output_folder(spark, output_dir)}/quarantine")
    return daily_stats


def sigma_clip_trades(
    trades: DataFrame, deviations: float
) -> tuple[DataFrame, DataFrame]:
    """Return daily statistics per symbol before and after clipping, and the outlier trades."""
    weight_aggs = alias_columns(trade_count="count(*)", lots="sum(size)")
    price_levels = materialize(
        trades.groupBy(*SYMBOL_DAY_KEY, "price").agg(*weight_aggs), "levels"
    )
    bounds_lookup = SkewAwareLookup(
        materialize(
            compute_sigma_clip_bounds(price_levels, SYMBOL_DAY_KEY, deviations),
            "ranges",
        ),
        SYMBOL_DAY_KEY,
    )
    inlier_lots = f"IF({_IS_INLIER}, lots, NULL)"
    daily_aggs = alias_columns(
        trade_count="sum(trade_count)",
        dropped_count=f"sum(IF({_IS_INLIER}, 0, trade_count))",
        rounds="max(rounds)",
        low_price="max(low_price)",
        high_price="max(high_price)",
        clean_vwap=f"sum(price * {inlier_lots}) / sum({inlier_lots})",
        raw_vwap="sum(price * lots) / sum(lots)",
    )
    daily_stats = (
        bounds_lookup.join(price_levels, "inner")
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(*daily_aggs)
    )
    return daily_stats, bounds_lookup.join(trades, "inner").filter(
        f"rounds > 0 AND NOT {_IS_INLIER}"
    )
