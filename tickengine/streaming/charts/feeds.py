"""Chart feeds of bars and averages: combined, filtered per viewer, or joined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns
from tickengine.functions.market_time import micros_between
from tickengine.operators.averages import ma_type
from tickengine.operators.lookup import cached_lookup
from tickengine.operators.messages import (
    decode_averages,
    decode_bars,
    decode_bars_or_averages,
)
from tickengine.schemas import (
    AVERAGE_FIELDS,
    AVERAGE_TYPE,
    BAR_TYPE,
    to_ddl,
    select_fields,
)
from tickengine.sources.stores import append_batch, read_batches
from tickengine.sources.tables import read_table_at, table_path
from tickengine.streaming.clock import Clock, after_every_window
from tickengine.streaming.intake import filter_valid_rows, read_stream
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import build_append_writer, read_append_sink

SHORTEST_MA_TYPE = ma_type(5)

MIXED_FEED_FIELDS = {
    "topic": "string",
    "record_id": "bigint",
    "msg_time": "timestamp",
    "symbol": "string",
    "type": "string",
    "ma_type": "string",
    "start_time": "timestamp",
    "price": "double",
    "payload": "string",
}
_VIEWER_AVERAGE_FIELDS = select_fields(
    AVERAGE_FIELDS, ["symbol", "start_time", "end_time", "sma_value", "count_of_vwap"]
)
VIEWER_FEED_FIELDS = {"record_id": "bigint", **_VIEWER_AVERAGE_FIELDS}
PAIR_FIELDS = {
    "bar_record_id": "bigint",
    "average_record_id": "bigint",
    "symbol": "string",
    "end_time": "timestamp",
    "vwap_price_per_sec": "double",
    "sma_value": "double",
    "wait_us": "bigint",
}


def mixed_feed_job(
    spark: SparkSession, settings: StreamSettings, average_source: str
) -> StreamJob:
    """Union the bar and average topics into one feed, without either blocking the other.

    The output is partitioned by type and sorted by symbol within each file, so a query for one
    symbol and type can skip most of the data.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sorted_df = batch_df.sortWithinPartitions("type", "symbol", "record_id")
        append_batch(sorted_df, settings.sink, batch_id, split_by=["type"])

    messages = with_columns(read_stream(spark, settings), topic="'bars'").unionByName(
        with_columns(
            read_stream(spark, settings, source=average_source), topic="'averages'"
        )
    )
    decoded = decode_bars_or_averages(
        messages, ["type", "ma_type", "vwap_price_per_sec", "sma_value"]
    ).filter(f"symbol IS NOT NULL AND type IN ('{BAR_TYPE}', '{AVERAGE_TYPE}')")
    feed = with_columns(
        decoded,
        price=f"IF(type = '{BAR_TYPE}', vwap_price_per_sec, sma_value)",
        payload="string(msg_value)",
    ).selectExpr(*MIXED_FEED_FIELDS)
    return StreamJob(
        spark, settings, {"feed": feed.writeStream.foreachBatch(write_batch)}
    )


def read_mixed_feed(spark: SparkSession, sink: str) -> DataFrame:
    """Read the output of ``mixed_feed_job``; filters on ``symbol`` and ``type`` are pushed down."""
    return read_batches(spark, sink, to_ddl(MIXED_FEED_FIELDS)).selectExpr(
        *MIXED_FEED_FIELDS
    )


def serve_mixed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar and average topics and return the combined feed, tagged by source topic."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    mixed_feed_job(spark, settings, table_path(data_dir, "ma_messages")).run()
    return read_mixed_feed(spark, settings.sink)


def viewer_feed_job(
    spark: SparkSession,
    settings: StreamSettings,
    watchlist: str,
    horizon: str = SHORTEST_MA_TYPE,
    partition: int | None = None,
) -> StreamJob:
    """Filter averages to one ``horizon`` and the symbols in the ``watchlist`` table.

    The table is reloaded for each micro-batch. If it is the subscriptions table, ``partition``
    restricts it to the symbols routed to that topic partition.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        watchlist_df = read_table_at(batch_df.sparkSession, watchlist, "subscriptions")
        if partition is not None:
            watchlist_df = watchlist_df.filter(F.col("msg_partition") == partition)
        with cached_lookup(watchlist_df.select("symbol"), ["symbol"]) as symbol_lookup:
            append_batch(
                symbol_lookup.join(batch_df, "left_semi"), settings.sink, batch_id
            )

    averages = decode_averages(
        read_stream(spark, settings), ["ma_type", *_VIEWER_AVERAGE_FIELDS]
    )
    feed = averages.filter(F.col("ma_type") == horizon).selectExpr(*VIEWER_FEED_FIELDS)
    return StreamJob(
        spark, settings, {"feed": feed.writeStream.foreachBatch(write_batch)}
    )


def filter_average_feed(
    spark: SparkSession,
    data_dir: str,
    horizon: str = SHORTEST_MA_TYPE,
    partition: int = 0,
) -> DataFrame:
    """Replay the average topic, filtered to one horizon and one partition's symbols."""
    settings = build_replay_settings(spark, data_dir, "ma_messages")
    watchlist = table_path(data_dir, "subscriptions")
    viewer_feed_job(spark, settings, watchlist, horizon, partition).run()
    return read_batches(spark, settings.sink, to_ddl(VIEWER_FEED_FIELDS)).drop("batch")


def pairing_job(
    spark: SparkSession,
    settings: StreamSettings,
    average_source: str,
    wait_seconds: int = 30,
    salts: int = 2,
) -> StreamJob:
    """Left join each bar to the matching 5-second averages that arrive within ``wait_seconds``.

    Unmatched bars are emitted with null average columns. The join key is symbol and end time, so a
    high-volume symbol does not cause skew. Duplicates of a bar are spread across ``salts`` buckets,
    and averages are replicated to every bucket. ``salts`` must not change for a given checkpoint.
    """
    clock = Clock(spark, settings, after_every_window)

    def filter_and_watermark(decoded: DataFrame, observation_name: str) -> DataFrame:
        return clock.watermark(filter_valid_rows(decoded, observation_name), "msg_time")

    bars = filter_and_watermark(
        decode_bars(clock.read(), ["vwap_price_per_sec"], "end_time"), "bars"
    )
    average_messages = clock.read(source=average_source)
    averages = filter_and_watermark(
        decode_averages(average_messages, ["ma_type", "sma_value"], "end_time"),
        "averages",
    ).filter(f"ma_type = '{SHORTEST_MA_TYPE}'")

    salted_bars = bars.selectExpr("*", f"pmod(hash(record_id), {salts}) AS salt").alias(
        "bar"
    )
    replicated_averages = averages.selectExpr(
        "*", f"explode(sequence(0, {salts - 1})) AS salt"
    ).alias("average")
    wait_interval = f"INTERVAL {wait_seconds} SECONDS"
    join_conditions = [
        *(f"average.{key} = bar.{key}" for key in ("symbol", "end_time", "salt")),
        f"average.msg_time >= bar.msg_time - {wait_interval}",
        f"average.msg_time <= bar.msg_time + {wait_interval}",
    ]
    pairs = salted_bars.join(
        replicated_averages, F.expr(" AND ".join(join_conditions)), "left"
    ).selectExpr(
        "bar.record_id AS bar_record_id",
        "average.record_id AS average_record_id",
        "bar.symbol",
        "bar.end_time",
        "bar.vwap_price_per_sec",
        "average.sma_value",
        f"{micros_between('bar.msg_time', 'average.msg_time')} AS wait_us",
    )
    writer = build_append_writer(pairs, settings.sink)
    return StreamJob(spark, settings, {"pairs": writer}, clock)


def stream_bar_average_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar and average topics and return every bar with its 5-second averages."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    pairing_job(spark, settings, table_path(data_dir, "ma_messages")).run()
    return read_append_sink(spark, settings.sink, PAIR_FIELDS)
