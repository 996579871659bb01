"""Deduplicate trades redelivered by the feed."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.operators.messages import decode_ticks
from tickengine.operators.ticks import IS_REAL
from tickengine.streaming.clock import Clock, after_every_window
from tickengine.streaming.intake import filter_valid_rows, mark_late
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import build_append_writer, read_append_sink

UNIQUE_TRADE_FIELDS = {
    "record_id": "bigint",
    "symbol": "string",
    "tick_time": "timestamp",
    "serial": "string",
    "price": "double",
    "size": "int",
}


def dedupe_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Deduplicate the tick topic's trades, appending the first on-time message for each.

    The deduplication key is symbol, time and serial; messages without a serial are always unique.
    Duplicates may arrive out of order across partitions, so a trade is emitted and its state
    evicted only once the lateness threshold rules out an earlier duplicate.
    """
    clock = Clock(spark, settings, after_every_window)
    decoded = decode_ticks(clock.read(), ["type", "serial", "price", "size"])
    ticks = filter_valid_rows(mark_late(decoded, "tick_time", settings), "ticks")
    fallback_key = alias_columns(unnumbered="IF(serial IS NULL, record_id, NULL)")
    trades = (
        clock.watermark(ticks, "tick_time")
        .filter(IS_REAL)
        .groupBy("symbol", "tick_time", "serial", *fallback_key)
        .agg(
            *alias_columns(
                price="min_by(price, record_id)",
                size="min_by(size, record_id)",
                record_id="min(record_id)",
                copies="count(*)",
            )
        )
        .observe("trades", *alias_columns(passed="count(*)", repeats="sum(copies - 1)"))
    )
    writer = build_append_writer(trades.selectExpr(*UNIQUE_TRADE_FIELDS), settings.sink)
    return StreamJob(spark, settings, {"trades": writer}, clock)


def stream_dedupe_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick topic and return the deduplicated trades."""
    settings = build_replay_settings(spark, data_dir, "tick_messages")
    dedupe_job(spark, settings).run()
    return read_append_sink(spark, settings.sink, UNIQUE_TRADE_FIELDS)
