"""Tests for feed ingestion, heartbeat generation and trade deduplication."""

import json
import time

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.rows import MIDNIGHT, at, frame, message, trade
from tickengine.definitions import load_job_sql
from tickengine.operators.messages import decode_ticks
from tickengine.schemas import JSON_NAMES, MESSAGE_COLUMNS, TICK_FIELDS
from tickengine.sources.tables import read_table, table_path
from tickengine.sources.topics import open_topic
from tickengine.streaming.feed.dedupe import UNIQUE_TRADE_FIELDS, dedupe_job
from tickengine.streaming.feed.ingest import (
    PUBLISHED_TICK_FIELDS,
    ingest_feed,
    ingest_job,
    stream_clock_heartbeats,
)
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.sinks import read_append_sink


def test_late_trade_adds_only_missing_heartbeats(spark, tables, topic):
    subscriptions_path = table_path(
        tables(subscriptions=[{"symbol": "A", "msg_partition": 3}]), "subscriptions"
    )
    settings = topic.reader()
    # The truncated frame is synthetic test data.
    frames = [frame(trade(2.5)), frame(trade(2, symbol="a")), frame('{"event": "da')]
    topic.deliver(*frames, table="feed_frames")
    counts = ingest_job(spark, settings, subscriptions_path).run()
    assert (counts["frames_with_trade"], counts["frames_malformed"]) == (2, 1)
    topic.deliver(frame(trade(0.5), 9), frame(trade(4.5), 9), table="feed_frames")
    ingest_job(spark, settings, subscriptions_path).run()

    messages = open_topic(settings.sink).read(spark)
    trades = [("EQUITY", at(second), 3, 200.0) for second in (0.5, 2.5, 4.5)]
    heartbeats = [("heartbeat", at(second), 3, 200.0) for second in range(5)]
    ticks = decode_ticks(messages).select(
        "type", "tick_time", "msg_partition", "yesterday_price"
    )
    assert_rows_equal(ticks, trades + heartbeats)
    for (value,) in collect_rows(messages, "msg_value"):
        assert list(json.loads(value)) == [
            JSON_NAMES.get(name, name) for name in TICK_FIELDS
        ]


def test_published_json_matches_ingested_ticks(spark, odd_dir):
    settings = build_replay_settings(spark, odd_dir, "feed_frames")
    ingest_job(spark, settings, table_path(odd_dir, "subscriptions")).run()
    messages = open_topic(settings.sink).read(
        spark, {"frame_id": "bigint", **MESSAGE_COLUMNS}
    )
    ticks = decode_ticks(messages).select("frame_id", *PUBLISHED_TICK_FIELDS)
    assert_matches_sql(ticks, load_job_sql(ingest_feed), odd_dir)


def test_heartbeats_fill_intraday_gaps_but_not_overnight_gaps(spark, tables):
    frames = [frame(trade(second)) for second in (0, MIDNIGHT - 2, MIDNIGHT + 2)]
    data_dir = tables(
        feed_frames=frames, subscriptions=[{"symbol": "A", "msg_partition": 0}]
    )
    assert ingest_feed(spark, data_dir).filter("type = 'heartbeat'").count() == MIDNIGHT


def test_wall_clock_emits_one_heartbeat_per_second_per_subscribed_symbol(
    spark, odd_dir
):
    started_at = time.time()
    heartbeats = stream_clock_heartbeats(spark, odd_dir, seconds=2)
    actual = collect_rows(
        heartbeats.selectExpr(
            "unix_seconds(tick_time)", "symbol", "msg_partition", "type"
        )
    )
    first, last = actual[0][0], actual[-1][0]
    assert started_at - 1 <= first < last <= time.time()
    subscriptions = collect_rows(read_table(spark, odd_dir, "subscriptions"))
    expected = [
        (second, *row, "heartbeat")
        for second in range(first, last + 1)
        for row in subscriptions
    ]
    assert_rows_equal(actual, expected)


def test_dedupe_removes_duplicates_reports_counts_and_evicts_state(spark, topic):
    settings = topic.reader()
    resent = trade(0, serial="7")
    topic.deliver(
        message(resent, 1), message({**resent, "serial": 7}, 30), message(resent, 31)
    )
    topic.deliver(message(trade(99, serial="8"), 100))
    counts = dedupe_job(spark, settings).run()
    assert (
        counts["trades_passed"],
        counts["trades_repeats"],
        counts["ticks_late"],
    ) == (1, 1, 1)

    topic.deliver(message(trade(199), 200))
    with dedupe_job(spark, settings).running() as (query,):
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    unique_trades = read_append_sink(spark, settings.sink, UNIQUE_TRADE_FIELDS)
    assert collect_rows(unique_trades, "record_id") == [(1,), (4,)]
