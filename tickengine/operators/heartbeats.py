"""Heartbeats: synthetic ticks that fill gaps so that seconds without trades still produce a bar."""

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.prices import DEFAULT_YESTERDAY_PRICE
from tickengine.operators.day_blocks import SYMBOL_DAY_PARTITION
from tickengine.operators.ticks import IS_REAL
from tickengine.session import shuffle_partitions

# Constant values for the heartbeat columns other than the symbol and timestamp.
HEARTBEAT_VALUES = {
    "type": "'heartbeat'",
    "exchange": "string(NULL)",
    "market": "string(NULL)",
    "price": "0D",
    "size": "0",
    "bid": "0D",
    "ask": "0D",
    "volume": "0",
    "is_continuous": "false",
    "serial": "'heartbeat_serial'",
    "id": "'heartbeat_id'",
    "channel": "'heartbeat_channel'",
    "yesterday_price": DEFAULT_YESTERDAY_PRICE,
}


def generate_heartbeats(
    spans: DataFrame, first: str, last: str, *passthrough_columns: str
) -> DataFrame:
    """Generate one heartbeat per row of ``spans`` and epoch second from ``first`` to ``last``.

    Spans that end before they start are skipped. ``symbol`` and ``passthrough_columns`` are copied.
    """
    exploded = spans.filter(f"{first} <= {last}").selectExpr(
        "symbol", *passthrough_columns, f"explode(sequence({first}, {last})) AS beat"
    )
    return exploded.select(
        "symbol",
        *passthrough_columns,
        *alias_columns(tick_time="timestamp_seconds(beat)", **HEARTBEAT_VALUES),
    )


def generate_subscription_heartbeats(
    subscriptions: DataFrame, first: int, last: int
) -> DataFrame:
    """Generate one heartbeat per subscribed symbol and epoch second from ``first`` to ``last``.

    Repartitioning by symbol and minute first distributes a long backlog across all tasks.
    """
    minutes = subscriptions.selectExpr(
        "*", f"explode(sequence({first}L, {last}L, 60)) AS since"
    )
    partitioned = minutes.repartition(
        shuffle_partitions(minutes.sparkSession), "symbol", "since"
    )
    return generate_heartbeats(
        partitioned, "since", f"least(since + 59, {last}L)", "msg_partition"
    )


def generate_missing_heartbeats(ticks: DataFrame) -> DataFrame:
    """Generate a heartbeat for each empty second between a symbol's first and last daily trades."""
    per_second = ticks.groupBy(
        "symbol", "trade_date", *alias_columns(epoch_second="unix_seconds(tick_time)")
    ).agg(*alias_columns(has_trade=f"bool_or({IS_REAL})"))
    with_bounds = with_columns(
        per_second,
        next_second=f"lead(epoch_second) OVER ({SYMBOL_DAY_PARTITION} ORDER BY epoch_second)",
        first_trade=f"min(IF(has_trade, epoch_second, NULL)) OVER ({SYMBOL_DAY_PARTITION})",
        last_trade=f"max(IF(has_trade, epoch_second, NULL)) OVER ({SYMBOL_DAY_PARTITION})",
    )
    between_trades = with_bounds.filter(
        "epoch_second >= first_trade AND next_second <= last_trade"
    )
    return generate_heartbeats(between_trades, "epoch_second + 1", "next_second - 1")


def extend_spans(known_spans: DataFrame, trades: DataFrame) -> DataFrame:
    """Extend each symbol's daily ``first_second`` and ``last_second`` to cover ``trades``.

    The previous bounds from ``known_spans`` are returned as ``known_first`` and ``known_last``.
    Unchanged spans are omitted.
    """
    previous_spans = with_columns(
        known_spans, known_first="first_second", known_last="last_second"
    )
    second = "unix_seconds(tick_time)"
    trade_spans = trades.select(
        "symbol",
        "trade_date",
        "msg_partition",
        *alias_columns(first_second=second, last_second=second),
    )
    return (
        previous_spans.unionByName(trade_spans, allowMissingColumns=True)
        .groupBy("symbol", "trade_date")
        .agg(
            *alias_columns(
                msg_partition="max(msg_partition)",
                first_second="min(first_second)",
                last_second="max(last_second)",
                known_first="min(known_first)",
                known_last="max(known_last)",
            )
        )
        .filter("NOT (first_second <=> known_first AND last_second <=> known_last)")
    )


def generate_incremental_heartbeats(spans: DataFrame) -> DataFrame:
    """Generate a heartbeat for each second that ``extend_spans`` added outside the known bounds."""
    range_before = "first_second, coalesce(known_first - 1, last_second)"
    range_after = "known_last + 1, last_second"
    new_ranges = spans.selectExpr(
        "symbol",
        "msg_partition",
        f"stack(2, {range_before}, {range_after}) AS (first_new, last_new)",
    )
    # Spark would otherwise put these few rows in one task, although each explodes into thousands.
    partitioned = new_ranges.repartition(
        shuffle_partitions(spans.sparkSession), "symbol", "first_new"
    )
    return generate_heartbeats(partitioned, "first_new", "last_new", "msg_partition")
