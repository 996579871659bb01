"""Reconcile the recorded bars against the tick archive."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.functions.market_time import market_date
from tickengine.operators.bars import BAR_KEY, aggregate_ticks_to_bars
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.ticks import filter_valid_ticks
from tickengine.plans.store.repairs import merge_partial_bars
from tickengine.sources.reports import write_report
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.tables import read_table

# Half a cent, plus a margin for floating-point error in sums.
_PRICE_TOLERANCE = 0.005001
_EXACT_MATCH_COLUMNS = ("real_data_count", "filled_data_count", "size_per_sec")


def reconcile_stored_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the recorded bars with bars rebuilt from the ticks, and report the days to backfill.

    A day needs a backfill if the archive covers it and any bar is mismatched, missing or extra.
    """
    rebuilt_bars = aggregate_ticks_to_bars(
        filter_valid_ticks(read_table(spark, data_dir, "ticks")), "tick_id"
    )
    recorded_bars = merge_partial_bars(read_table(spark, data_dir, "recorded_bars"))
    counts = materialize(
        compute_reconciliation_counts(rebuilt_bars, recorded_bars), "agreement"
    )

    is_covered = "sum(matching_count + differing_count + missing_count) > 0"
    has_discrepancies = "sum(differing_count + missing_count + extra_count) > 0"
    backfill_flags = counts.groupBy("trade_date").agg(
        *alias_columns(day_needs_backfill=f"{is_covered} AND {has_discrepancies}")
    )
    backfill_days = (
        backfill_flags.filter("day_needs_backfill")
        .selectExpr("string(trade_date)")
        .collect()
    )
    report = {"days_to_backfill": sorted(day for (day,) in backfill_days)}
    write_report(spark, resolve_output_folder(spark, output_dir), "backfill", report)
    return (
        SkewAwareLookup(backfill_flags, ["trade_date"])
        .join(counts)
        .select(*counts.columns, "day_needs_backfill")
    )


def compute_reconciliation_counts(
    rebuilt_bars: DataFrame, stored_bars: DataFrame
) -> DataFrame:
    """Count the matching, differing, missing and extra bars in ``stored_bars`` per symbol and day.

    Both inputs must be unique by symbol and second.
    """
    metrics_struct = (
        f"struct({', '.join(_EXACT_MATCH_COLUMNS)}, vwap_price_per_sec AS price)"
    )
    joined_bars = rebuilt_bars.selectExpr(
        *BAR_KEY, f"{metrics_struct} AS rebuilt"
    ).join(
        stored_bars.selectExpr(*BAR_KEY, f"{metrics_struct} AS kept"),
        list(BAR_KEY),
        "full",
    )
    exact_columns_match = " AND ".join(
        f"rebuilt.{name} = kept.{name}" for name in _EXACT_MATCH_COLUMNS
    )
    is_match = f"{exact_columns_match} AND abs(rebuilt.price - kept.price) <= {_PRICE_TOLERANCE}D"
    return joined_bars.groupBy(
        "symbol", *alias_columns(trade_date=market_date("start_time"))
    ).agg(
        *alias_columns(
            matching_count=f"count_if({is_match})",
            differing_count=f"count_if(NOT ({is_match}))",
            missing_count="count_if(kept IS NULL)",
            extra_count="count_if(rebuilt IS NULL)",
        )
    )
