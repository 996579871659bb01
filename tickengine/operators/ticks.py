"""Predicates, filters and derived columns for ticks."""

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns
from tickengine.functions.market_time import market_date
from tickengine.functions.strict_json import is_epoch_micros

# A tick with a null type is neither real nor a heartbeat.
IS_REAL = "type <> 'heartbeat'"
IS_HEARTBEAT = "type = 'heartbeat'"
IS_TRADE = f"({IS_REAL} AND price > 0 AND size > 0)"

# Missing, zero, locked and crossed quotes have no meaningful spread.
HAS_VALID_QUOTE = "(bid > 0 AND ask > bid)"
SPREAD_BPS = f"IF({HAS_VALID_QUOTE}, 20000 * (ask - bid) / (ask + bid), NULL)"

PADDED_EPOCH_MICROS = "lpad(string(unix_micros(tick_time)), 16, '0')"


def with_tick_time(ticks: DataFrame) -> DataFrame:
    """Keep archived ticks with a valid timestamp and add ``tick_time`` and ``trade_date``."""
    timestamp = "timestamp_micros(try_cast(time AS bigint))"
    valid_ticks = ticks.filter(is_epoch_micros("time"))
    return with_columns(
        valid_ticks, tick_time=timestamp, trade_date=market_date(timestamp)
    )


def with_archive_columns(ticks: DataFrame) -> DataFrame:
    """Add the archive's ``tick_id``, ``received_at`` and ``time`` to decoded tick messages."""
    return with_columns(
        ticks, tick_id="record_id", received_at="msg_time", time=PADDED_EPOCH_MICROS
    )


def filter_valid_ticks(ticks: DataFrame) -> DataFrame:
    """Return archived ticks with a non-null symbol and a valid timestamp."""
    return with_tick_time(ticks.filter("symbol IS NOT NULL"))


def filter_real_ticks(ticks: DataFrame) -> DataFrame:
    """Return valid real (non-heartbeat) ticks, regardless of price and size."""
    return filter_valid_ticks(ticks.filter(IS_REAL))


def filter_trades(ticks: DataFrame) -> DataFrame:
    """Return valid real (non-heartbeat) ticks with a positive price and size."""
    return filter_valid_ticks(ticks.filter(IS_TRADE))


def tick_sort_key_expr(arrival_id: str) -> str:
    """Return a SQL sort key that orders ticks by time, breaking ties by ``arrival_id``.

    The key is a single wide decimal because a struct would force a sort-based aggregation.
    """
    return f"(cast(unix_micros(tick_time) AS decimal(16)) * {2**64}BD + {arrival_id})"
