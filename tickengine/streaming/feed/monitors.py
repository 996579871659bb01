"""Streaming feed metrics: per-symbol totals, per-partition consumer receipts, and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import (
    MICROS_PER_SECOND,
    market_date,
    micros_between,
)
from tickengine.operators.messages import IS_DECODED, decode_ticks
from tickengine.operators.ticks import IS_REAL
from tickengine.schemas import TICK_SOURCE_COLUMNS
from tickengine.streaming.clock import Clock
from tickengine.streaming.intake import normalise_ticks, read_stream
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import read_update_sink, build_update_writer

DAY_TOTAL_FIELDS = {
    "symbol": "string",
    "trade_date": "date",
    "message_count": "bigint",
    "traded_size": "bigint",
    "last_record_id": "bigint",
}
RECEIPT_FIELDS = {
    "msg_partition": "int",
    "message_count": "bigint",
    "byte_count": "bigint",
    "first_record_id": "bigint",
    "last_record_id": "bigint",
}
LATENCY_FIELDS = {
    "exchange": "string",
    "minute_start": "timestamp",
    "tick_count": "bigint",
    "late_count": "bigint",
    "p50_us": "bigint",
    "p95_us": "bigint",
    "p99_us": "bigint",
    "max_us": "bigint",
}

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def day_totals_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Aggregate message count and traded size per symbol and day, with no lateness limit.

    Malformed messages are grouped under a null symbol and date, so counts reconcile with the topic.
    """
    ticks = decode_ticks(read_stream(spark, settings), ["type", "size"])
    totals = ticks.groupBy(
        *alias_columns(
            symbol=f"IF({IS_DECODED}, symbol, NULL)",
            trade_date=f"IF({IS_DECODED}, {market_date('tick_time')}, NULL)",
        )
    ).agg(
        *alias_columns(
            message_count="count(*)",
            traded_size=f"coalesce(sum(IF({IS_DECODED} AND {IS_REAL}, size, 0)), 0)",
            last_record_id="max(record_id)",
        )
    )
    return StreamJob(
        spark, settings, {"totals": build_update_writer(totals, settings.sink)}
    )


def read_day_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Read the latest totals from a ``day_totals_job`` sink."""
    return read_update_sink(spark, sink, DAY_TOTAL_FIELDS, ["symbol", "trade_date"])


def stream_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick topic and return its totals per symbol and day."""
    settings = build_replay_settings(spark, data_dir, "tick_messages")
    day_totals_job(spark, settings).run()
    return read_day_totals(spark, settings.sink)


def receipts_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Count the messages and bytes consumed from each partition of any topic."""
    receipts = (
        read_stream(spark, settings)
        .groupBy("msg_partition")
        .agg(
            *alias_columns(
                message_count="count(*)",
                byte_count="coalesce(sum(length(msg_value)), 0)",
                first_record_id="min(record_id)",
                last_record_id="max(record_id)",
            )
        )
    )
    return StreamJob(
        spark, settings, {"receipts": build_update_writer(receipts, settings.sink)}
    )


def read_receipts(spark: SparkSession, sink: str) -> DataFrame:
    """Read the latest per-partition counts from a ``receipts_job`` sink."""
    return read_update_sink(spark, sink, RECEIPT_FIELDS, ["msg_partition"])


def latency_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Estimate trade latency percentiles per exchange and minute.

    The source is the tick topic or archive. Each window holds one small quantile sketch in state
    until the watermark passes it.
    """
    clock = Clock(spark, settings)
    ticks = normalise_ticks(clock.read(TICK_SOURCE_COLUMNS), ["type", "exchange"])
    latencies = with_columns(
        clock.watermark(ticks, "received_at").filter(
            f"{IS_REAL} AND tick_time IS NOT NULL"
        ),
        exchange="coalesce(exchange, 'unknown')",
        latency=micros_between("tick_time", "received_at"),
    )
    minute_stats = latencies.groupBy(
        "exchange", F.window("received_at", "1 minute")
    ).agg(
        *alias_columns(
            tick_count="count(*)",
            late_count=f"count_if(latency > {settings.lateness_seconds * MICROS_PER_SECOND})",
            quantiles=f"percentile_approx(latency, array(0.5, 0.95, 0.99), {_QUANTILE_ACCURACY})",
            max_us="max(latency)",
        )
    )
    report = with_columns(
        minute_stats,
        minute_start="window.start",
        p50_us="quantiles[0]",
        p95_us="quantiles[1]",
        p99_us="quantiles[2]",
    ).selectExpr(*LATENCY_FIELDS)
    return StreamJob(
        spark, settings, {"latency": build_update_writer(report, settings.sink)}, clock
    )


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick archive and return its latency metrics per exchange and minute."""
    settings = build_replay_settings(spark, data_dir, "ticks")
    latency_job(spark, settings).run()
    return read_update_sink(
        spark, settings.sink, LATENCY_FIELDS, ["exchange", "minute_start"]
    )
