"""Feed traffic reports: ingestion outcomes, subscription gaps and partition load.

These jobs aggregate by symbol before joining subscriptions to avoid join skew on hot symbols.
"""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import first_match, alias_columns
from tickengine.functions.market_time import MINUTE, period_start
from tickengine.operators.messages import decode_frames, decode_ticks
from tickengine.operators.ticks import IS_REAL
from tickengine.sources.tables import read_repartitioned, read_table


def feed_frame_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw frames ingestion accepts and why it skips the rest."""
    return count_frame_outcomes(
        read_repartitioned(spark, data_dir, "feed_frames"),
        read_table(spark, data_dir, "subscriptions"),
    )


def count_frame_outcomes(frames: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count frames and bytes per minute, event and outcome.

    The outcome is a decode error, 'unsubscribed' or 'accepted'.
    """
    group_columns = alias_columns(
        minute_start=period_start("received_at", MINUTE),
        event="coalesce(event, '(none)')",
    )
    agg_exprs = alias_columns(
        frames="count(*)",
        bytes="sum(octet_length(payload))",
        longest="max(octet_length(payload))",
    )
    symbol_stats = (
        decode_frames(frames, [])
        .groupBy(*group_columns, "fault", "symbol")
        .agg(*agg_exprs)
    )
    outcome_expr = (
        "coalesce(fault, IF(msg_partition IS NULL, 'unsubscribed', 'accepted'))"
    )
    return (
        symbol_stats.join(subscriptions, "symbol", "left")
        .groupBy("minute_start", "event", *alias_columns(outcome=outcome_expr))
        .agg(
            *alias_columns(
                frame_count="sum(frames)",
                byte_count="sum(bytes)",
                max_bytes="bigint(max(longest))",
            )
        )
    )


def subscription_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbols received without a subscription and subscribed symbols with no trades."""
    return find_unmatched_symbols(
        read_table(spark, data_dir, "ticks"),
        read_table(spark, data_dir, "subscriptions"),
    )


def find_unmatched_symbols(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return symbols with status 'unsubscribed', 'silent' (no ticks) or 'no_trades'."""
    agg_exprs = alias_columns(
        ticks="count(*)",
        trades=f"count_if({IS_REAL})",
        last_received_at="max(received_at)",
    )
    symbol_stats = ticks.filter("symbol IS NOT NULL").groupBy("symbol").agg(*agg_exprs)
    status_expr = first_match(
        unsubscribed="msg_partition IS NULL",
        silent="ticks IS NULL",
        no_trades="trades = 0",
    )
    return (
        symbol_stats.join(subscriptions, "symbol", "full")
        .selectExpr(
            "symbol",
            f"{status_expr} AS status",
            "msg_partition",
            "coalesce(ticks, 0) AS tick_count",
            "coalesce(trades, 0) AS real_count",
            "last_received_at",
        )
        .filter("status IS NOT NULL")
    )


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report partition skew and routing errors in the tick topic."""
    return compute_partition_load(
        read_repartitioned(spark, data_dir, "tick_messages"),
        read_table(spark, data_dir, "subscriptions"),
    )


def compute_partition_load(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Compute load, misrouted and unknown counts, and the top symbol per partition and minute."""
    symbol_stats = (
        decode_ticks(messages, [])
        .groupBy(
            "msg_partition",
            *alias_columns(minute_start=period_start("msg_time", MINUTE)),
            "symbol",
        )
        .agg(
            *alias_columns(
                messages="count(*)", bytes="coalesce(sum(length(msg_value)), 0)"
            )
        )
    )
    routes = subscriptions.withColumnRenamed("msg_partition", "route")
    return (
        symbol_stats.join(routes, "symbol", "left")
        .groupBy("msg_partition", "minute_start")
        .agg(
            *alias_columns(
                message_count="sum(messages)",
                byte_count="sum(bytes)",
                misrouted_count="sum(IF(route <> msg_partition, messages, 0))",
                unknown_count="sum(IF(route IS NULL, messages, 0))",
                top_symbol="min_by(symbol, IF(symbol IS NULL, NULL, struct(-messages, symbol)))",
                top_count="max(IF(symbol IS NULL, 0, messages))",
            )
        )
    )
