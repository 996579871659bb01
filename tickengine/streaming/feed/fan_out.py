"""Archive the tick topic and fan out to downstream consumers, decoding the topic only once."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.operators.messages import decode_ticks
from tickengine.operators.ticks import with_archive_columns
from tickengine.schemas import TICK_COLUMNS
from tickengine.sources.stores import append_batch
from tickengine.sources.tables import read_table, table_path
from tickengine.streaming.bars.building import CLOSED_BAR_FIELDS, closed_bars_job
from tickengine.streaming.charts.board import quote_board_job, read_quote_board
from tickengine.streaming.clock import Clock
from tickengine.streaming.feed.monitors import latency_job
from tickengine.streaming.intake import for_each_valid_batch
from tickengine.streaming.jobs import JobChain, StreamJob, build_next_stage_settings
from tickengine.streaming.market.bursts import BURST_FIELDS, bursts_job
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import read_append_sink


def tick_archive_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Append the tick topic's valid messages to a directory with the ``ticks`` table layout."""

    def archive_batch(ticks: DataFrame, batch_id: int) -> None:
        append_batch(
            with_archive_columns(ticks).selectExpr(*TICK_COLUMNS),
            settings.sink,
            batch_id,
        )

    clock = Clock(spark, settings)
    writer = for_each_valid_batch(
        decode_ticks(clock.read()), "messages", settings, archive_batch
    )
    return StreamJob(spark, settings, {"archive": writer}, clock)


def fan_out_job(spark: SparkSession, settings: StreamSettings) -> JobChain:
    """Archive the tick topic and derive closed bars, bursts, the quote board and latencies from it.

    The sink contains the ``ticks`` table and one subdirectory per consumer. Consumer watermarks
    wait for the archive job's backlog as well as their own.
    """
    ticks_path = table_path(settings.sink, "ticks")
    archive_settings = replace(
        settings, sink=ticks_path, checkpoint=f"{settings.checkpoint}/archive"
    )
    archive_job = tick_archive_job(spark, archive_settings)
    builders = {
        "closed_bars": closed_bars_job,
        "bursts": bursts_job,
        "quote_board": quote_board_job,
        "latency": latency_job,
    }
    consumers = [
        build_job(
            spark,
            build_next_stage_settings(
                spark, settings, name, ticks_path, f"{settings.sink}/{name}"
            ),
        )
        for name, build_job in builders.items()
    ]
    for consumer in consumers:
        if consumer.clock:
            consumer.clock.follow(archive_job.clock)
    return JobChain([archive_job], consumers)


def fan_out_tick_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick topic to all consumers and summarise their output per symbol."""
    settings = build_replay_settings(spark, data_dir, "tick_messages")
    fan_out_job(spark, settings).run()
    bars = read_append_sink(spark, f"{settings.sink}/closed_bars", CLOSED_BAR_FIELDS)
    bursts = read_append_sink(spark, f"{settings.sink}/bursts", BURST_FIELDS)
    board = read_quote_board(spark, f"{settings.sink}/quote_board")
    outputs = [
        read_table(spark, settings.sink, "ticks").select("symbol", "tick_id"),
        bars.select("symbol", "start_time"),
        bursts.select("symbol", "first_time"),
        board.select("symbol", "last_time", "last_price"),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), outputs)
    return combined.groupBy("symbol").agg(
        *alias_columns(
            archived_count="count(tick_id)",
            closed_bar_count="count(start_time)",
            burst_count="count(first_time)",
            last_time="max(last_time)",
            last_price="max(last_price)",
        )
    )
