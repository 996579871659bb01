"""Aggregate streaming ticks into one-second bars, emitted incrementally or once when final."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickengine.operators.bars import (
    BAR_INPUT_COLUMNS,
    BAR_KEY,
    BAR_METRIC_COLUMNS,
    build_bars_from_aggregates,
    merge_partial_aggregates,
    compute_partial_aggregates,
    build_windowed_bars,
)
from tickengine.operators.messages import IS_DECODED, decode_ticks, encode_bars
from tickengine.schemas import BAR_FIELDS, TICK_SOURCE_COLUMNS, select_fields
from tickengine.sources.scratch import cached
from tickengine.sources.topics import open_topic
from tickengine.streaming.clock import Clock
from tickengine.streaming.history import append_and_get_history
from tickengine.streaming.intake import (
    filter_valid_rows,
    normalise_ticks,
    for_each_valid_batch,
    mark_late,
    read_stream,
)
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import (
    build_append_writer,
    publish_in_order,
    read_append_sink,
    read_last_published,
)

CLOSED_BAR_FIELDS = select_fields(
    BAR_FIELDS,
    [
        *BAR_KEY,
        "end_time",
        "real_data_count",
        "filled_data_count",
        "size_per_sec",
        "vwap_price_per_sec",
        "real_or_filled",
    ],
)


def second_bars_job(
    spark: SparkSession, settings: StreamSettings, revise_for_seconds: int | None = None
) -> StreamJob:
    """Publish a bar for each symbol and second of the tick topic, keyed by symbol.

    A bar is emitted on its first tick and re-emitted in full as more ticks arrive, superseding
    earlier messages. Each micro-batch's partial aggregates are stored by time, so a late tick is
    merged only with the aggregates for its own second. Lateness is therefore unbounded, unless
    ``revise_for_seconds`` sets a threshold beyond which ticks are rejected.
    """

    def publish_batch(ticks: DataFrame, batch_id: int) -> None:
        with cached(compute_partial_aggregates(ticks, "record_id")) as new_aggregates:
            history = append_and_get_history(
                new_aggregates, f"{settings.checkpoint}/totals", batch_id
            )
            bars = build_bars_from_aggregates(
                merge_partial_aggregates(new_aggregates.union(history))
            )
            publish_in_order(bars, batch_id, settings.sink, encode_bars)

    decoded = decode_ticks(read_stream(spark, settings), BAR_INPUT_COLUMNS)
    if revise_for_seconds is not None:
        lateness_settings = replace(settings, lateness_seconds=revise_for_seconds)
        decoded = mark_late(decoded, "tick_time", lateness_settings)
    writer = for_each_valid_batch(decoded, "ticks", settings, publish_batch)
    return StreamJob(spark, settings, {"bars": writer})


def stream_second_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick topic and return the last bar published for each symbol and second."""
    settings = build_replay_settings(spark, data_dir, "tick_messages")
    second_bars_job(spark, settings).run()
    fields = select_fields(
        BAR_FIELDS, [*BAR_KEY, "end_time", "type", *BAR_METRIC_COLUMNS]
    )
    return read_last_published(spark, settings.sink, fields, BAR_KEY)


def closed_bars_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Append each one-second bar once, after the lateness threshold has passed.

    The source is the tick topic or archive. The watermark follows the latest tick across symbols,
    so heartbeats advance it in a quiet market. Windows still open at end of input are not emitted.
    """

    def normalise_and_mark_late(df: DataFrame) -> DataFrame:
        return mark_late(normalise_ticks(df, BAR_INPUT_COLUMNS), "tick_time", settings)

    def get_max_tick_micros() -> int:
        ticks = normalise_and_mark_late(
            open_topic(settings.source).read(spark, TICK_SOURCE_COLUMNS)
        )
        return (
            ticks.filter(IS_DECODED)
            .selectExpr("unix_micros(max(tick_time))")
            .first()[0]
            or 0
        )

    clock = Clock(spark, settings, closing_time=get_max_tick_micros)
    ticks = filter_valid_rows(
        normalise_and_mark_late(clock.read(TICK_SOURCE_COLUMNS)), "ticks"
    )
    bars = build_windowed_bars(clock.watermark(ticks, "tick_time"), "tick_id")
    writer = build_append_writer(bars.selectExpr(*CLOSED_BAR_FIELDS), settings.sink)
    return StreamJob(spark, settings, {"bars": writer}, clock)


def stream_closed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick archive and return the bars closed as of its latest tick."""
    settings = build_replay_settings(spark, data_dir, "ticks")
    closed_bars_job(spark, settings).run()
    return read_append_sink(spark, settings.sink, CLOSED_BAR_FIELDS)
