"""Streaming moving averages over sliding windows with a one-second slide."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import period_start, plus_seconds
from tickengine.operators.averages import (
    AVERAGE_KEY,
    HORIZONS,
    WINDOW_BOUNDS,
    WINDOW_TOTALS,
    WindowAggregate,
    unpivot_horizons,
    sliding_averages,
    windowed_totals,
)
from tickengine.operators.bars import (
    BAR_INPUT_COLUMNS,
    BAR_KEY,
    BAR_METRIC_COLUMNS,
    REAL_OR_FILLED,
    build_windowed_bars,
)
from tickengine.operators.latest import get_latest_per_key
from tickengine.operators.messages import (
    IS_DECODED,
    decode_bars,
    decode_ticks,
    encode_averages,
    encode_bars,
)
from tickengine.schemas import AVERAGE_FIELDS, select_fields
from tickengine.sources.scratch import cached
from tickengine.sources.stores import append_batch
from tickengine.sources.topics import open_topic
from tickengine.streaming.clock import Clock, after_every_window
from tickengine.streaming.history import append_and_get_history
from tickengine.streaming.intake import (
    REJECT_COLUMNS,
    filter_valid_rows,
    observe_error_counts,
    for_each_valid_batch,
    mark_late,
    read_stream,
)
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import publish_in_order, read_last_published

AVERAGING_TRIGGER_SECONDS = 15

# Bar columns needed to compute averages, in addition to the symbol and timestamp.
_AVERAGE_INPUT_COLUMNS = ("vwap_price_per_sec", "size_per_sec", "real_or_filled")


def moving_averages_job(
    spark: SparkSession,
    settings: StreamSettings,
    horizons: Sequence[int] = HORIZONS,
    final_only: bool = False,
) -> StreamJob:
    """Publish the bar topic's moving averages over ``horizons`` seconds, keyed by symbol.

    Every 15 seconds, each updated window is emitted with its running aggregate, superseding earlier
    messages. With ``final_only``, each window is emitted once, after the lateness threshold. Bars
    are not deduplicated; for a topic that revises its bars, use ``revised_averages_job``.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            averages = unpivot_horizons(batch_df.filter("reject IS NULL"), horizons)
            publish_in_order(averages, batch_id, settings.sink, encode_averages)
            rejects = batch_df.filter("reject IS NOT NULL").select("reject.*")
            append_batch(rejects, settings.rejects_folder, batch_id)

    clock = Clock(spark, settings, after_every_window if final_only else None)
    flagged_bars = mark_late(
        decode_bars(clock.read(), _AVERAGE_INPUT_COLUMNS), "start_time", settings
    )
    # Keep invalid messages in this query, using arrival time as event time, to avoid decoding twice.
    rows = observe_error_counts(flagged_bars, "bars").select(
        "symbol",
        *_AVERAGE_INPUT_COLUMNS,
        *alias_columns(
            start_time=f"IF({IS_DECODED}, start_time, msg_time)",
            reject=f"IF({IS_DECODED}, NULL, struct({', '.join(REJECT_COLUMNS)}))",
        ),
    )
    watermarked = clock.watermark(rows, "start_time")
    totals = windowed_totals(watermarked, "start_time", horizons, aside=["reject"])
    writer = totals.writeStream.outputMode(
        "append" if final_only else "update"
    ).foreachBatch(publish_batch)
    return StreamJob(
        spark, settings, {"averages": writer}, clock, AVERAGING_TRIGGER_SECONDS
    )


def stream_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar topic and return the final 5-, 10- and 15-second average of each window."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    moving_averages_job(spark, settings).run()
    return read_final_averages(spark, settings.sink)


def revised_averages_job(
    spark: SparkSession, settings: StreamSettings, horizons: Sequence[int] = HORIZONS
) -> StreamJob:
    """Publish the moving averages of a bar topic whose later messages replace earlier ones.

    Only the latest message per symbol and second is used, however late it arrives. Each micro-batch
    recomputes and publishes the affected windows, using only the neighbouring bars.
    """
    value_columns = ["record_id", *_AVERAGE_INPUT_COLUMNS]
    extra_aggregates = {
        **WINDOW_BOUNDS,
        "is_changed": WindowAggregate("max", "is_changed"),
    }

    def publish_batch(bars: DataFrame, batch_id: int) -> None:
        aligned_bars = with_columns(bars, start_time=period_start("start_time", 1))
        with cached(
            get_latest_per_key(aligned_bars, BAR_KEY, "record_id", value_columns)
        ) as new_bars:
            history = append_and_get_history(
                new_bars, f"{settings.checkpoint}/bars", batch_id, max(horizons) - 1
            )
            bar_versions = with_columns(new_bars, is_changed="true").union(
                with_columns(history, is_changed="false")
            )
            latest_bars = get_latest_per_key(
                bar_versions, BAR_KEY, "record_id", [*value_columns, "is_changed"]
            )
            updated_averages = sliding_averages(
                latest_bars, horizons, extra_aggregates
            ).filter("is_changed")
            publish_in_order(updated_averages, batch_id, settings.sink, encode_averages)

    decoded = decode_bars(read_stream(spark, settings), _AVERAGE_INPUT_COLUMNS)
    writers = {
        "averages": for_each_valid_batch(decoded, "bars", settings, publish_batch)
    }
    return StreamJob(
        spark, settings, writers, default_trigger_seconds=AVERAGING_TRIGGER_SECONDS
    )


def stream_revised_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar topic and return each window's average, using the latest bar per second."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    revised_averages_job(spark, settings).run()
    return read_final_averages(spark, settings.sink)


def unrounded_averages_job(
    spark: SparkSession,
    settings: StreamSettings,
    horizons: Sequence[int] = HORIZONS,
    print_input: bool = False,
) -> StreamJob:
    """Publish unrounded averages without a message key, using ``emitted_at`` as event time.

    A null price or size defaults to 0, and a bar that is not marked real is treated as filled.
    ``print_input`` also writes the incoming messages to the console.
    """
    clock = Clock(spark, settings)
    messages = clock.read()
    decoded = decode_bars(messages, _AVERAGE_INPUT_COLUMNS, event_time="emitted_at")
    with_defaults = with_columns(
        filter_valid_rows(mark_late(decoded, "emitted_at", settings), "bars"),
        start_time="emitted_at",
        vwap_price_per_sec="coalesce(vwap_price_per_sec, 0)",
        size_per_sec="coalesce(size_per_sec, 0)",
        real_or_filled="coalesce(real_or_filled, 'filled')",
    )
    totals = windowed_totals(
        clock.watermark(with_defaults, "start_time"), "start_time", horizons
    )
    averages = unpivot_horizons(totals, horizons, rounded=False)
    encode = partial(encode_averages, keyed=False)
    publish_batch = partial(publish_in_order, address=settings.sink, encode=encode)
    writers = {
        "averages": averages.writeStream.outputMode("update").foreachBatch(
            publish_batch
        )
    }
    if print_input:
        raw_messages = messages.selectExpr(
            "record_id", "msg_time", "string(msg_value) AS message"
        )
        writers["console"] = raw_messages.writeStream.format("console").option(
            "truncate", False
        )
    return StreamJob(spark, settings, writers, clock)


def stream_unrounded_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar topic and return the final unrounded average of each window."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    unrounded_averages_job(spark, settings).run()
    return read_final_averages(spark, settings.sink)


def read_final_averages(spark: SparkSession, topic_dir: str) -> DataFrame:
    """Return the last average published to a file-based topic for each window."""
    fields = select_fields(
        AVERAGE_FIELDS, [*AVERAGE_KEY, "end_time", "type", "sma_value", *WINDOW_TOTALS]
    )
    return read_last_published(spark, topic_dir, fields, AVERAGE_KEY)


def ticks_to_averages_job(
    spark: SparkSession,
    settings: StreamSettings,
    bar_sink: str,
    horizons: Sequence[int] = HORIZONS,
) -> StreamJob:
    """Compute bars and averages from the tick topic in a single query, publishing each once.

    A bar is finalised together with the windows that share its end time, so they use the same row.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not batch_df.count():
                return
            averages = unpivot_horizons(batch_df, horizons)
            publish_in_order(averages, batch_id, settings.sink, encode_averages)
            bars = with_columns(
                batch_df.filter("last_data_time IS NOT NULL"),
                start_time=plus_seconds("end_time", -1),
                real_or_filled=REAL_OR_FILLED,
            )
            publish_in_order(bars, batch_id, bar_sink, encode_bars)

    clock = Clock(spark, settings, after_every_window)
    decoded = decode_ticks(clock.read(), BAR_INPUT_COLUMNS)
    ticks = filter_valid_rows(mark_late(decoded, "tick_time", settings), "ticks")
    second_bars = build_windowed_bars(clock.watermark(ticks, "tick_time"), "record_id")
    # Exclude the string column, which would force a sort aggregate instead of a hash aggregate.
    metric_columns = [name for name in BAR_METRIC_COLUMNS if name != "real_or_filled"]
    writer = windowed_totals(
        second_bars, "window", horizons, metric_columns
    ).writeStream.foreachBatch(publish_batch)
    return StreamJob(
        spark, settings, {"averages": writer}, clock, other_sinks=(bar_sink,)
    )


def stream_ticks_to_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick topic through both stages and return the published averages."""
    settings = build_replay_settings(spark, data_dir, "tick_messages")
    ticks_to_averages_job(spark, settings, bar_sink=f"{settings.sink}_bars").run()
    fields = select_fields(
        AVERAGE_FIELDS, [*AVERAGE_KEY, "end_time", "sma_value", *WINDOW_TOTALS]
    )
    return open_topic(settings.sink).read(spark, fields).drop("sum_of_vwap")
