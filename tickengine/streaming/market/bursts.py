"""Detect trading bursts by grouping each symbol's trades into session windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import alias_columns
from tickengine.operators.ticks import IS_TRADE
from tickengine.schemas import TICK_SOURCE_COLUMNS
from tickengine.streaming.clock import Clock, after_every_window
from tickengine.streaming.intake import filter_valid_rows, normalise_ticks, mark_late
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import build_append_writer, read_append_sink

BURST_FIELDS = {
    "symbol": "string",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "trade_count": "bigint",
    "traded_size": "bigint",
    "vwap": "double",
    "high_price": "double",
    "low_price": "double",
}


def bursts_job(
    spark: SparkSession, settings: StreamSettings, quiet_seconds: int = 2
) -> StreamJob:
    """Append each trading burst once more than ``quiet_seconds`` have passed without a trade.

    The source is the tick topic or archive. Heartbeats advance the clock but never extend a burst.
    """
    clock = Clock(spark, settings, after_every_window)
    normalised = normalise_ticks(
        clock.read(TICK_SOURCE_COLUMNS), ["type", "price", "size"]
    )
    ticks = filter_valid_rows(mark_late(normalised, "tick_time", settings), "ticks")
    bursts = (
        clock.watermark(ticks, "tick_time")
        .filter(IS_TRADE)
        .groupBy("symbol", F.session_window("tick_time", f"{quiet_seconds} seconds"))
        .agg(
            *alias_columns(
                first_time="min(tick_time)",
                last_time="max(tick_time)",
                trade_count="count(*)",
                traded_size="sum(size)",
                vwap="sum(price * size) / sum(size)",
                high_price="max(price)",
                low_price="min(price)",
            )
        )
    )
    writer = build_append_writer(bursts.selectExpr(*BURST_FIELDS), settings.sink)
    return StreamJob(spark, settings, {"bursts": writer}, clock)


def stream_trading_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick archive and return all of its bursts."""
    settings = build_replay_settings(spark, data_dir, "ticks")
    bursts_job(spark, settings).run()
    return read_append_sink(spark, settings.sink, BURST_FIELDS)
