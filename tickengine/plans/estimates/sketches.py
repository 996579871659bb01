"""Estimate metrics with mergeable sketches to avoid sorts and exact distinct counts.

Each task aggregates its own rows into sketches, and only the sketches are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.functions.market_time import DAY, MINUTE, period_start
from tickengine.operators.ticks import (
    filter_real_ticks,
    filter_trades,
    filter_valid_ticks,
)
from tickengine.sources.scratch import resolve_output_folder
from tickengine.sources.tables import read_table, write_table

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# 2^15 registers give a standard error of 0.6% in 16 KB.
_HLL_PRECISION = 15
# Enough counters to keep the count error below 0.1% of all ticks.
_MAX_TRACKED_SYMBOLS = 4000
# Halfway between the share that must be reported (1%) and the share that must not (0.5%).
_HEAVY_HITTER_THRESHOLD = 0.0075


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's typical and block trade sizes, per day and over all days."""
    return estimate_size_quantiles(filter_trades(read_table(spark, data_dir, "ticks")))


def estimate_size_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 trade size per symbol and ``period`` (a date or 'all')."""
    quantiles = f"percentile_approx(size, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        trades.selectExpr("symbol", "size", "explode(array(trade_date, NULL)) AS day")
        .groupBy("symbol", "day")
        .agg(
            *alias_columns(
                trade_count="count(*)", sizes=quantiles, max_size="max(size)"
            )
        )
        .selectExpr(
            "symbol",
            "coalesce(string(day), 'all') AS period",
            "trade_count",
            "sizes[0] AS size_p50",
            "sizes[1] AS size_p90",
            "sizes[2] AS size_p99",
            "max_size",
        )
    )


def approx_distinct_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct symbol and trade counts per minute and day from stored minute sketches."""
    minute_sketches = build_minute_sketches(
        filter_real_ticks(read_table(spark, data_dir, "ticks"))
    )
    stored_sketches = write_table(
        minute_sketches, f"{resolve_output_folder(spark, output_dir)}/minute_sketches"
    )
    return estimate_activity_per_period(stored_sketches, "minute", MINUTE).unionByName(
        estimate_activity_per_period(stored_sketches, "day", DAY)
    )


def build_minute_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of symbols and trades for each minute."""
    return ticks.groupBy(
        *alias_columns(minute_start=period_start("tick_time", MINUTE))
    ).agg(
        *alias_columns(
            row_count="count(*)",
            symbols=f"hll_sketch_agg(xxhash64(symbol), {_HLL_PRECISION})",
            trades=f"hll_sketch_agg(xxhash64(symbol, tick_time, serial), {_HLL_PRECISION})",
        )
    )


def estimate_activity_per_period(
    minute_sketches: DataFrame, level: str, period_seconds: int
) -> DataFrame:
    """Merge stored minute sketches into per-period estimates without rereading the ticks."""
    group_cols = alias_columns(
        level=f"'{level}'", period_start=period_start("minute_start", period_seconds)
    )
    return minute_sketches.groupBy(*group_cols).agg(
        *alias_columns(
            row_count="sum(row_count)",
            symbol_estimate="hll_sketch_estimate(hll_union_agg(symbols))",
            trade_estimate="hll_sketch_estimate(hll_union_agg(trades))",
        )
    )


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols whose share of a day's ticks is large enough to cause partition skew."""
    return find_heavy_hitters(filter_valid_ticks(read_table(spark, data_dir, "ticks")))


def find_heavy_hitters(ticks: DataFrame) -> DataFrame:
    """Find all symbols with 1% or more of a day's ticks, and none under 0.5%, by top-k sketch."""
    max_heavy_hitters = int(2 / _HEAVY_HITTER_THRESHOLD)
    top_k_expr = f"approx_top_k(symbol, {max_heavy_hitters}, {_MAX_TRACKED_SYMBOLS})"
    return (
        ticks.groupBy("trade_date")
        .agg(*alias_columns(busiest=top_k_expr, day_total="count(*)"))
        .selectExpr(
            "trade_date", "inline(busiest) AS (symbol, tick_estimate)", "day_total"
        )
        .filter(f"tick_estimate >= {_HEAVY_HITTER_THRESHOLD} * day_total")
    )
