"""Populate the tick topic with trades from the raw feed and heartbeats to fill the gaps."""

import time
from contextlib import ExitStack
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import market_date
from tickengine.functions.prices import DEFAULT_YESTERDAY_PRICE
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY
from tickengine.operators.heartbeats import (
    extend_spans,
    generate_subscription_heartbeats,
    generate_incremental_heartbeats,
)
from tickengine.operators.lookup import cached_lookup
from tickengine.operators.messages import (
    FRAME_ERROR_CONDITIONS,
    IS_DECODED,
    decode_frames,
    encode_ticks,
)
from tickengine.operators.ticks import IS_REAL
from tickengine.schemas import FRAME_COLUMNS, TICK_FIELDS, select_fields
from tickengine.sources.scratch import cached
from tickengine.sources.tables import read_table_at, table_path
from tickengine.sources.topics import open_topic
from tickengine.streaming.history import KeyedTable
from tickengine.streaming.intake import read_stream
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings

HeartbeatMode = Literal["between_trades", "wall_clock"]

PUBLISHED_TICK_FIELDS = {
    "symbol": "string",
    "msg_partition": "int",
    "type": "string",
    "tick_time": "timestamp",
    **select_fields(
        TICK_FIELDS,
        ["serial", "price", "size", "bid", "ask", "volume", "yesterday_price"],
    ),
}

_SPANS_SCHEMA = (
    "symbol string, trade_date date, first_second bigint, last_second bigint"
)


def ingest_job(
    spark: SparkSession,
    settings: StreamSettings,
    subscriptions: str,
    heartbeats: HeartbeatMode = "between_trades",
) -> StreamJob:
    """Decode raw frames into ticks and publish each to its symbol's partition of the tick topic.

    Trades are filtered to the symbols in the ``subscriptions`` table, reloaded each micro-batch.
    For a live feed, set ``heartbeats`` to ``wall_clock`` to emit one per symbol per second, even
    when no frames arrive. For a recorded feed, use ``between_trades`` to emit one per second from
    a symbol's first trade of the day to its last; late trades backfill only missing heartbeats.
    The mode must not change for a given checkpoint.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        symbols = read_table_at(session, subscriptions, "subscriptions")
        with cached(batch), cached_lookup(
            symbols, ["symbol"]
        ) as symbol_lookup, ExitStack() as stack:
            trades = with_columns(
                symbol_lookup.join(batch, "inner"),
                yesterday_price=DEFAULT_YESTERDAY_PRICE,
            )
            if heartbeats == "wall_clock":
                trades, heartbeat_ticks = trades.filter(
                    IS_REAL
                ), _generate_clock_heartbeats(batch, symbols)
            else:
                spans_table = KeyedTable(
                    session,
                    f"{settings.checkpoint}/spans",
                    _SPANS_SCHEMA,
                    SYMBOL_DAY_KEY,
                )
                trade_dates = spans_table.days_of(batch)
                spans = extend_spans(
                    spans_table.read(trade_dates, before=batch_id), trades
                )
                spans_table.update(
                    stack.enter_context(cached(spans)), batch_id, trade_dates
                )
                heartbeat_ticks = generate_incremental_heartbeats(spans)
            ticks = trades.unionByName(heartbeat_ticks, allowMissingColumns=True)
            open_topic(settings.sink).publish(encode_ticks(ticks), batch_id)

    error_count_exprs = {
        error: f"count_if(fault = '{error}')" for error in FRAME_ERROR_CONDITIONS
    }
    frames = decode_frames(read_stream(spark, settings, FRAME_COLUMNS)).drop("payload")
    observed = frames.observe(
        "frames",
        *alias_columns(with_trade=f"count_if({IS_DECODED})", **error_count_exprs),
    )
    valid_frames = observed.filter(IS_DECODED).drop("event", "fault")
    tick_stream = with_columns(valid_frames, trade_date=market_date("tick_time"))
    if heartbeats == "wall_clock":
        tick_stream = tick_stream.unionByName(
            _read_wall_clock_stream(spark), allowMissingColumns=True
        )
    writers = {"ticks": tick_stream.writeStream.foreachBatch(publish_batch)}
    return StreamJob(spark, settings, writers, default_trigger_seconds=1)


def ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw feed into a tick topic and return its trades and heartbeats."""
    settings = build_replay_settings(spark, data_dir, "feed_frames")
    ingest_job(spark, settings, table_path(data_dir, "subscriptions")).run()
    return open_topic(settings.sink).read(
        spark, {"frame_id": "bigint", **PUBLISHED_TICK_FIELDS}
    )


def clock_heartbeats_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Publish one heartbeat per subscribed symbol per wall-clock second to the tick topic.

    The source is the subscriptions table, reloaded for each micro-batch. The rate source's offset
    is checkpointed, so slow batches and restarts never skip or duplicate a second. If the topic
    should also contain trades, use ``ingest_job`` to publish the heartbeats instead.
    """

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        symbols = read_table_at(batch.sparkSession, settings.source, "subscriptions")
        open_topic(settings.sink).publish(
            encode_ticks(_generate_clock_heartbeats(batch, symbols)), batch_id
        )

    writer = _read_wall_clock_stream(spark).writeStream.foreachBatch(publish_batch)
    return StreamJob(spark, settings, {"heartbeats": writer})


def stream_clock_heartbeats(
    spark: SparkSession, data_dir: str, seconds: int = 2
) -> DataFrame:
    """Run the heartbeat job for at least ``seconds`` and return the published heartbeats."""
    settings = build_replay_settings(spark, data_dir, "subscriptions")
    run_for_seconds(clock_heartbeats_job(spark, settings), seconds)
    return open_topic(settings.sink).read(spark, PUBLISHED_TICK_FIELDS)


def run_for_seconds(job: StreamJob, seconds: int) -> None:
    """Run a job that stops once caught up, covering at least ``seconds`` of wall-clock time.

    The first run initialises the rate source, and the second publishes the elapsed seconds.
    """
    job.run()
    time.sleep(seconds)
    job.run()


def _read_wall_clock_stream(spark: SparkSession) -> DataFrame:
    rate_stream = (
        spark.readStream.format("rate").options(rowsPerSecond=1, numPartitions=1).load()
    )
    return rate_stream.selectExpr("unix_seconds(timestamp) AS beat")


def _generate_clock_heartbeats(batch: DataFrame, symbols: DataFrame) -> DataFrame:
    first_second, last_second = batch.selectExpr("min(beat)", "max(beat)").first()
    if first_second is None:
        return generate_subscription_heartbeats(symbols.limit(0), 0, 0)
    return generate_subscription_heartbeats(symbols, first_second, last_second)
