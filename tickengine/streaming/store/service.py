"""End-to-end pipeline from raw frames to ticks, bars and averages in topics and daily stores."""

import time
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.operators.averages import AVERAGE_KEY
from tickengine.operators.bars import BAR_KEY
from tickengine.operators.latest import get_latest_per_key
from tickengine.operators.ticks import IS_HEARTBEAT
from tickengine.schemas import AVERAGE_FIELDS, BAR_FIELDS
from tickengine.sources.scratch import create_scratch_folder
from tickengine.sources.tables import table_path
from tickengine.sources.topics import open_topic
from tickengine.streaming.bars.averaging import revised_averages_job
from tickengine.streaming.bars.building import second_bars_job
from tickengine.streaming.feed.ingest import (
    PUBLISHED_TICK_FIELDS,
    HeartbeatMode,
    ingest_job,
)
from tickengine.streaming.jobs import JobChain, build_next_stage_settings
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import read_last_published
from tickengine.streaming.store.daily import (
    DAILY_AVERAGES,
    DAILY_BARS,
    average_store_job,
    bar_store_job,
)

# Reference SQL for ``run_live_service``, excluding the counts that depend on wall-clock time.
ACTIVE_TOTALS_SQL = """
WITH prices AS (
    SELECT symbol, date_trunc('second', tick_time) AS bar_start,
           coalesce(sum(price * size), 0) / sum(size) AS price
    FROM feed_trades
    WHERE type <> 'heartbeat'
    GROUP BY symbol, bar_start
    HAVING sum(size) <> 0
),
active AS (
    SELECT symbol, 'per_sec_data' AS series, price AS value FROM prices
    UNION ALL
    SELECT symbol, window_type, round(avg(price)::DECIMAL(38, 8), 2)::DOUBLE
    FROM prices, window_offsets
    GROUP BY symbol, window_type, bar_start - back
),
all_series AS (SELECT 'per_sec_data' AS series UNION SELECT window_type FROM window_offsets)
SELECT symbol, series, sink, count(value) AS active_count, coalesce(sum(value), 0) AS value_sum
FROM subscriptions CROSS JOIN all_series CROSS JOIN (VALUES ('topic'), ('store')) AS sinks(sink)
LEFT JOIN active USING (symbol, series)
GROUP BY symbol, series, sink
"""


def service_job(
    spark: SparkSession,
    settings: StreamSettings,
    subscriptions: str,
    heartbeats: HeartbeatMode = "wall_clock",
    topic_prefix: str | None = None,
    jdbc_url: str | None = None,
) -> JobChain:
    """Build the full pipeline from the raw feed, with each stage consuming its upstream topic.

    The ``ticks``, ``bars`` and ``averages`` topics are prefixed with ``topic_prefix`` (e.g.
    kafka://host:port/), which defaults to the sink's ``topics`` folder. The ``bars`` and
    ``averages`` stores are written under the sink, and their daily tables to ``jdbc_url`` if set.

    A late trade updates only its bar and the windows that contain it, with no limit on lateness.
    The stores retain every revision; ``read_bars`` and ``read_averages`` return the latest ones.
    """
    prefix = topic_prefix or f"{settings.sink}/topics/"
    tick_topic, bar_topic, average_topic = (
        f"{prefix}{name}" for name in ("ticks", "bars", "averages")
    )
    ingest_settings = replace(
        settings, sink=tick_topic, checkpoint=f"{settings.checkpoint}/ingest"
    )
    bar_settings = build_next_stage_settings(
        spark, settings, "bars", tick_topic, bar_topic
    )
    average_settings = build_next_stage_settings(
        spark, settings, "averages", bar_topic, average_topic
    )
    bar_store_settings = build_next_stage_settings(
        spark, settings, "bar_store", bar_topic, f"{settings.sink}/bars"
    )
    average_store_settings = build_next_stage_settings(
        spark, settings, "average_store", average_topic, f"{settings.sink}/averages"
    )
    return JobChain(
        [ingest_job(spark, ingest_settings, subscriptions, heartbeats)],
        [second_bars_job(spark, bar_settings)],
        [
            revised_averages_job(spark, average_settings),
            bar_store_job(spark, bar_store_settings, jdbc_url),
        ],
        [average_store_job(spark, average_store_settings, jdbc_url)],
    )


def read_bars(spark: SparkSession, sink: str) -> DataFrame:
    """Read the latest stored bar for each symbol and second."""
    return _current(DAILY_BARS.read(spark, f"{sink}/bars"), BAR_KEY)


def read_averages(spark: SparkSession, sink: str) -> DataFrame:
    """Read the latest stored average for each window."""
    return _current(DAILY_AVERAGES.read(spark, f"{sink}/averages"), AVERAGE_KEY)


def run_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the raw feed through the service and aggregate its stores by symbol, date and series."""
    settings = build_replay_settings(spark, data_dir, "feed_frames")
    service_job(
        spark, settings, table_path(data_dir, "subscriptions"), "between_trades"
    ).run()
    stored_df = _union_price_and_average_series(
        read_bars(spark, settings.sink), read_averages(spark, settings.sink)
    )
    return stored_df.groupBy("symbol", "trade_date", "series").agg(
        *alias_columns(
            row_count="count(*)",
            priced_count="count_if(value <> 0)",
            value_sum="sum(value)",
        )
    )


def run_live_service(spark: SparkSession, data_dir: str, seconds: int = 2) -> DataFrame:
    """Replay the raw feed with wall-clock heartbeats spanning at least ``seconds``.

    The service starts on an empty source. After ``seconds`` it resumes with the recorded feed and
    processes all frames plus the heartbeats due by then. This keeps the heartbeat time range, which
    adds work for every symbol, independent of how long the frames take to process.

    Return totals by symbol and series for both the topics and the stores, including the number of
    rows that overlap the heartbeat time range.
    """
    settings = build_replay_settings(spark, data_dir, "feed_frames")
    subscriptions = table_path(data_dir, "subscriptions")
    empty_feed_settings = replace(
        settings, source=create_scratch_folder(spark, "silence")
    )
    (ingest,), *_ = service_job(spark, empty_feed_settings, subscriptions).stages
    ingest.run()
    time.sleep(seconds)
    service_job(spark, settings, subscriptions).run()

    topics_dir = f"{settings.sink}/topics"
    heartbeat_ticks = (
        open_topic(f"{topics_dir}/ticks")
        .read(spark, PUBLISHED_TICK_FIELDS)
        .filter(IS_HEARTBEAT)
    )
    bound_exprs = [
        f"coalesce(unix_seconds({agg_func}(tick_time)), 0)"
        for agg_func in ("min", "max")
    ]
    first_heartbeat, last_heartbeat = heartbeat_ticks.selectExpr(*bound_exprs).first()
    published_df = _union_price_and_average_series(
        read_last_published(spark, f"{topics_dir}/bars", BAR_FIELDS, BAR_KEY),
        read_last_published(
            spark, f"{topics_dir}/averages", AVERAGE_FIELDS, AVERAGE_KEY
        ),
    )
    stored_df = _union_price_and_average_series(
        read_bars(spark, settings.sink), read_averages(spark, settings.sink)
    )
    combined_df = with_columns(published_df, sink="'topic'").unionByName(
        with_columns(stored_df, sink="'store'"), True
    )
    overlaps_heartbeats = f"unix_seconds(start_time) <= {last_heartbeat} AND unix_seconds(end_time) > {first_heartbeat}"
    return combined_df.groupBy("symbol", "series", "sink").agg(
        *alias_columns(
            active_count="count_if(is_active)",
            value_sum="sum(IF(is_active, value, 0))",
            clock_count=f"count_if({overlaps_heartbeats})",
        )
    )


def _union_price_and_average_series(bars: DataFrame, averages: DataFrame) -> DataFrame:
    price_series = with_columns(
        bars, series="type", value="vwap_price_per_sec", is_active="size_per_sec <> 0"
    )
    average_series = with_columns(
        averages, series="ma_type", value="sma_value", is_active="count_of_vwap > 0"
    )
    return price_series.unionByName(average_series, allowMissingColumns=True)


def _current(revisions: DataFrame, key: tuple[str, ...]) -> DataFrame:
    key_columns = [*key, "trade_date"]
    value_columns = [name for name in revisions.columns if name not in key_columns]
    return get_latest_per_key(revisions, key_columns, "record_id", value_columns)
