"""Audit the feed for late ticks, heartbeat outages and missing volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import (
    MICROS_PER_SECOND,
    micros_between,
    more_than_seconds_apart,
)
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY, SYMBOL_DAY_PARTITION
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tickengine.operators.ticks import (
    IS_HEARTBEAT,
    IS_REAL,
    filter_real_ticks,
    filter_valid_ticks,
)
from tickengine.sources.scratch import materialize
from tickengine.sources.tables import read_table

CANDIDATE_WATERMARK_DELAYS = (0, 1, 5, 15, 30, 60, 300)

# Heartbeats are expected every second; a gap longer than this threshold is an outage.
_OUTAGE_THRESHOLD_SECONDS = 2
# Bucket width for the range join, so each trade is compared with only a few outages.
_BUCKET_SECONDS = 10


def lateness_bound_audit(
    spark: SparkSession,
    data_dir: str,
    bounds: Sequence[int] = CANDIDATE_WATERMARK_DELAYS,
) -> DataFrame:
    """Report the data each watermark delay (in seconds) would drop, to help tune streaming jobs."""
    return count_late_ticks_per_delay(
        filter_valid_ticks(read_table(spark, data_dir, "ticks")), bounds
    )


def count_late_ticks_per_delay(ticks: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Count late ticks and affected bars per day and watermark delay.

    A tick is late if it lags the maximum event time seen so far by more than the delay.
    """
    unique_ticks = ticks.select(
        "tick_id", "symbol", "trade_date", "tick_time"
    ).distinct()
    with_max_event_time = with_running_aggregates(
        unique_ticks,
        [],
        ["tick_id"],
        {"clock": RunningAggregate("max", "tick_time")},
        ticks,
    )
    late_conditions = {bound: f"lag > {bound * MICROS_PER_SECOND}" for bound in bounds}
    # In-order ticks are never late, so they share one group per day instead of one per bar.
    bar_stats = (
        with_columns(with_max_event_time, lag=micros_between("tick_time", "clock"))
        .groupBy(
            "trade_date",
            *alias_columns(
                bar_symbol="IF(lag > 0, symbol, NULL)",
                bar_second="IF(lag > 0, unix_seconds(tick_time), NULL)",
            ),
        )
        .agg(
            *alias_columns(
                **{
                    f"late_{bound}": f"count_if({is_late})"
                    for bound, is_late in late_conditions.items()
                },
                ticks="count(*)",
                lag="max(lag)",
            )
        )
    )
    loss_structs = ", ".join(
        f"struct({bound} AS bound_seconds, sum(ticks) AS tick_count, "
        f"sum(late_{bound}) AS late_count, count_if({is_late}) AS affected_bars)"
        for bound, is_late in late_conditions.items()
    )
    daily_stats = bar_stats.groupBy("trade_date").agg(
        *alias_columns(losses=f"array({loss_structs})", max_lag_us="max(lag)")
    )
    return daily_stats.selectExpr("trade_date", "inline(losses)", "max_lag_us")


def heartbeat_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's heartbeat gaps of over two seconds and report whether trades continued.

    Trades during the gap suggest a stalled heartbeat timer; no ticks suggest a producer failure.
    """
    return find_outages_with_trades(
        filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    )


def find_outages_with_trades(ticks: DataFrame) -> DataFrame:
    """Return one row per symbol and intraday heartbeat outage, with its trade count."""
    outages = materialize(_find_heartbeat_gaps(ticks.filter(IS_HEARTBEAT)), "outages")
    outage_buckets = outages.selectExpr(
        "*",
        f"explode(sequence({_time_bucket_expr('gap_start')}, {_time_bucket_expr('gap_end')})) AS bucket",
    )
    trades = with_columns(ticks.filter(IS_REAL), bucket=_time_bucket_expr("tick_time"))
    trade_counts = (
        SkewAwareLookup(outage_buckets, ["symbol", "bucket"])
        .join(trades, "inner")
        .filter("tick_time > gap_start AND tick_time < gap_end")
        .groupBy("symbol", "gap_start")
        .agg(*alias_columns(trades="count(DISTINCT tick_id)"))
    )
    return outages.join(trade_counts, ["symbol", "gap_start"], "left").selectExpr(
        "symbol",
        "gap_start",
        "gap_end",
        f"{micros_between('gap_start', 'gap_end')} AS gap_us",
        "coalesce(trades, 0) AS trade_count",
        "IF(trades IS NULL, 'no_ticks', 'heartbeat_only') AS kind",
    )


def missed_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the missing lots per symbol and day from jumps in cumulative volume."""
    return count_volume_discrepancies(
        filter_real_ticks(read_table(spark, data_dir, "ticks"))
    )


def count_volume_discrepancies(ticks: DataFrame) -> DataFrame:
    """Count volume gaps and conflicts per symbol and day.

    Cumulative volume rising by more than the trade's size is a gap; rising by less is a conflict.
    """
    ticks_with_volume = ticks.filter("volume IS NOT NULL AND size > 0")
    order_columns = ["tick_time", "volume"]
    trades = ticks_with_volume.groupBy(*SYMBOL_DAY_KEY, *order_columns).agg(
        *alias_columns(size="min_by(size, tick_id)")
    )
    previous_trade = RunningAggregate(
        "max", "struct(tick_time, volume)", WindowFrame.BEFORE
    )
    volume_jumps = with_columns(
        with_running_aggregates(
            trades,
            SYMBOL_DAY_KEY,
            order_columns,
            {"previous": previous_trade},
            sample_from=ticks_with_volume,
        ),
        jump="bigint(volume) - size - previous.volume",
    )
    return volume_jumps.groupBy(*SYMBOL_DAY_KEY).agg(
        *alias_columns(
            trade_count="count(*)",
            received_size="sum(size)",
            gap_count="count_if(jump > 0)",
            missed_size="sum(IF(jump > 0, jump, 0))",
            conflict_count="count_if(jump < 0)",
            first_gap_at="min(IF(jump > 0, tick_time, NULL))",
        )
    )


def _find_heartbeat_gaps(heartbeats: DataFrame) -> DataFrame:
    """Return outages, each measured from one second's last heartbeat to a later second's first."""
    heartbeats_by_second = heartbeats.groupBy(
        "symbol", "trade_date", *alias_columns(epoch_second="unix_seconds(tick_time)")
    ).agg(*alias_columns(first_beat="min(tick_time)", last_beat="max(tick_time)"))
    return heartbeats_by_second.selectExpr(
        "symbol",
        "last_beat AS gap_start",
        f"lead(first_beat) OVER ({SYMBOL_DAY_PARTITION} ORDER BY epoch_second) AS gap_end",
    ).filter(more_than_seconds_apart("gap_start", "gap_end", _OUTAGE_THRESHOLD_SECONDS))


def _time_bucket_expr(time_column: str) -> str:
    return f"unix_seconds({time_column}) DIV {_BUCKET_SECONDS}"
