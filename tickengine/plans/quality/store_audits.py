"""Audit the bar and average stores for completeness, accuracy and timeliness."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import all_not_null, with_columns, alias_columns
from tickengine.functions.market_time import (
    MICROS_PER_SECOND,
    daily_table_name,
    market_date,
    micros_between,
)
from tickengine.functions.prices import zero_below
from tickengine.operators.averages import (
    AVERAGE_KEY,
    HORIZONS,
    ma_type,
    sliding_averages,
)
from tickengine.operators.bars import BAR_KEY, drop_bars_with_null_keys
from tickengine.operators.day_blocks import SYMBOL_DAY_WINDOW
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tickengine.schemas import AVERAGE_TABLE_PREFIX, BAR_TABLE_PREFIX, BAR_TYPE
from tickengine.sources.tables import read_table


def daily_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the daily tables of both stores with their row count, time range and duplicate count."""
    return build_table_inventory(*_read_stored_tables(spark, data_dir))


def build_table_inventory(
    stored_bars: DataFrame, stored_averages: DataFrame
) -> DataFrame:
    """Summarize each daily table. Rows with a null start time fall under the date 'unknown'."""
    bar_counts = _count_rows_per_key(stored_bars, BAR_KEY, BAR_TABLE_PREFIX)
    average_counts = _count_rows_per_key(
        stored_averages, AVERAGE_KEY, AVERAGE_TABLE_PREFIX
    )
    return (
        bar_counts.unionByName(average_counts, allowMissingColumns=True)
        .groupBy("table_name", "trade_date")
        .agg(
            *alias_columns(
                row_count="sum(copies)",
                symbol_count="count(DISTINCT symbol)",
                keyless_count="sum(IF(has_key, 0, copies))",
                key_count="count_if(has_key)",
                repeated_count="sum(IF(has_key, copies - 1, 0))",
                first_start="min(start_time)",
                last_start="max(start_time)",
            )
        )
    )


def reconcile_stored_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the stored averages for accuracy and completeness by recomputing them from bars."""
    return count_average_discrepancies(*_read_stored_tables(spark, data_dir))


def count_average_discrepancies(
    stored_bars: DataFrame, stored_averages: DataFrame
) -> DataFrame:
    """Count the windows present in the stored averages, the recomputed averages or both.

    Returns one row per symbol, horizon and day that has a stored average. A window counts as
    differing if the two values are more than half a cent apart.
    """
    average_expr = "sum_of_vwap / count_of_vwap"
    ma_types = ", ".join(f"'{ma_type(seconds)}'" for seconds in HORIZONS)
    valid_averages = stored_averages.filter(
        f"{all_not_null(*BAR_KEY, 'sum_of_vwap')} AND ma_type IN ({ma_types}) AND count_of_vwap > 0"
    )
    traded_bars = drop_bars_with_null_keys(stored_bars).filter(
        "size_per_sec <> 0 AND vwap_price_per_sec IS NOT NULL"
    )
    source_bars = SkewAwareLookup(
        valid_averages.select("symbol").distinct(), ["symbol"]
    ).join(traded_bars, "left_semi")
    combined_averages = valid_averages.selectExpr(
        *AVERAGE_KEY, "average_id", f"{average_expr} AS published"
    ).unionByName(
        sliding_averages(source_bars).selectExpr(
            *AVERAGE_KEY, f"{average_expr} AS recomputed"
        ),
        allowMissingColumns=True,
    )
    windows = combined_averages.groupBy(*AVERAGE_KEY).agg(
        *alias_columns(
            published="max_by(published, average_id)", recomputed="max(recomputed)"
        )
    )
    return (
        with_columns(windows, gap="abs(published - recomputed)")
        .groupBy(
            "symbol", "ma_type", *alias_columns(trade_date=market_date("start_time"))
        )
        .agg(
            *alias_columns(
                both_count="count(gap)",
                published_only="count_if(recomputed IS NULL)",
                recomputed_only="count_if(published IS NULL)",
                differing_count="count_if(gap > 0.005001)",
                max_gap=zero_below("max(gap)", 0.000001),
            )
        )
        .filter("both_count + published_only > 0")
    )


def bar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report traded, filled and missing seconds and the longest trading gap per symbol and day."""
    return compute_daily_coverage(read_table(spark, data_dir, "stored_bars"))


def compute_daily_coverage(stored_bars: DataFrame) -> DataFrame:
    """Count real, filled and missing seconds per symbol and day, from first to last real bar."""
    bar_seconds = (
        drop_bars_with_null_keys(stored_bars)
        .groupBy(*BAR_KEY, *alias_columns(trade_date=market_date("start_time")))
        .agg(*alias_columns(is_real="bool_or(real_or_filled = 'real')"))
    )
    real_bars = with_columns(
        bar_seconds, position=f"row_number() OVER ({SYMBOL_DAY_WINDOW})"
    ).filter("is_real")
    next_real_start = f"lead(start_time) OVER ({SYMBOL_DAY_WINDOW})"
    trading_gaps = with_columns(
        real_bars,
        quiet_from="unix_seconds(start_time) + 1",
        quiet=f"coalesce(unix_seconds({next_real_start}) - unix_seconds(start_time) - 1, 0)",
    )
    daily_stats = trading_gaps.groupBy("symbol", "trade_date").agg(
        *alias_columns(
            first_real="min(start_time)",
            last_real="max(start_time)",
            span="max(quiet_from) - min(quiet_from) + 1",
            stored_seconds="max(position) - min(position) + 1",
            real_seconds="count(*)",
            longest_quiet="max(quiet)",
            longest_from="max_by(quiet_from, struct(quiet, -quiet_from))",
        )
    )
    return daily_stats.selectExpr(
        "symbol",
        "trade_date",
        "first_real",
        "last_real",
        "real_seconds",
        "stored_seconds - real_seconds AS filled_seconds",
        "span - stored_seconds AS missing_seconds",
        "real_seconds / span AS real_share",
        "longest_quiet",
        "IF(longest_quiet > 0, timestamp_seconds(longest_from), NULL) AS longest_quiet_start",
    )


def publish_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily percentiles of the delay between a bar or average's end and emit times."""
    return compute_delay_percentiles(*_read_stored_tables(spark, data_dir))


def compute_delay_percentiles(
    stored_bars: DataFrame, stored_averages: DataFrame
) -> DataFrame:
    """Compute publish delay statistics in microseconds per series and day.

    A negative delay means the row was emitted before its window ended.
    """
    delay_columns = alias_columns(
        trade_date=market_date("end_time"),
        delay=micros_between("end_time", "emitted_at"),
    )
    bars = with_columns(stored_bars, series=f"'{BAR_TYPE}'")
    averages = with_columns(stored_averages, series="ma_type")
    delays = bars.select("series", *delay_columns).unionByName(
        averages.select("series", *delay_columns)
    )
    delays = delays.filter(all_not_null("series", "delay"))

    group_keys = ["series", "trade_date"]
    cumulative_counts = with_running_aggregates(
        delays.groupBy(*group_keys, "delay").agg(*alias_columns(copies="count(*)")),
        keys=group_keys,
        order=["delay"],
        totals={
            "reached": RunningAggregate("sum", "copies"),
            "total": RunningAggregate("sum", "copies", WindowFrame.WHOLE),
        },
        sample_from=delays,
    )
    percentile_exprs = {
        f"p{p}_us": f"min(IF(100 * reached >= {p} * total, delay, NULL))"
        for p in (50, 95, 99)
    }
    return cumulative_counts.groupBy(*group_keys).agg(
        *alias_columns(
            row_count="sum(copies)",
            early_count="sum(IF(delay < 0, copies, 0))",
            over_30s_count=f"sum(IF(delay > {30 * MICROS_PER_SECOND}, copies, 0))",
            **percentile_exprs,
            max_us="max(delay)",
        )
    )


def _read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name) for name in ("stored_bars", "stored_averages")
    ]


def _count_rows_per_key(
    df: DataFrame, key_columns: tuple[str, ...], table_prefix: str
) -> DataFrame:
    trade_date_expr = market_date("start_time")
    return with_columns(
        df.groupBy(*key_columns).agg(*alias_columns(copies="count(*)")),
        has_key=all_not_null(*key_columns),
        trade_date=trade_date_expr,
        table_name=daily_table_name(table_prefix, trade_date_expr),
    )
