"""Pipeline integration tests: live runs, replays and batch jobs over stored streaming output."""

import time
from contextlib import ExitStack
from uuid import uuid4

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.rows import at, frame, heartbeat, message, trade
from tickengine.definitions import with_input_ctes
from tickengine.plans.bars.averaging import rolling_averages
from tickengine.plans.bars.building import second_bars
from tickengine.schemas import BAR_FIELDS
from tickengine.sources.tables import read_table_at, table_path
from tickengine.sources.topics import open_topic
from tickengine.streaming.bars.building import (
    CLOSED_BAR_FIELDS,
    closed_bars_job,
    second_bars_job,
)
from tickengine.streaming.charts.board import quote_board_job, read_quote_board
from tickengine.streaming.feed import ingest
from tickengine.streaming.feed.fan_out import tick_archive_job
from tickengine.streaming.feed.ingest import ingest_job
from tickengine.streaming.feed.monitors import latency_job
from tickengine.streaming.jobs import run_concurrently
from tickengine.streaming.market.bursts import BURST_FIELDS, bursts_job
from tickengine.streaming.sinks import read_append_sink
from tickengine.streaming.store.daily import bar_store_job
from tickengine.streaming.store.service import (
    ACTIVE_TOTALS_SQL,
    run_live_service,
    service_job,
)

SUBSCRIPTIONS = [
    {"symbol": "A", "msg_partition": 0},
    {"symbol": "QUIET", "msg_partition": 1},
]


def test_live_service_writes_all_sinks_and_emits_one_bar_per_second_for_idle_symbol(
    spark, tables, topic
):
    subscriptions_path = table_path(
        tables(subscriptions=SUBSCRIPTIONS), "subscriptions"
    )
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    topic.deliver(frame(trade(0.5, 10.0)), table="feed_frames")
    service = service_job(
        spark, topic.reader(until="stopped"), subscriptions_path, jdbc_url=url
    )
    with ExitStack() as stack:
        queries = [
            stack.enter_context(job.running())[0] for job, *_ in service.stages[:2]
        ]
        while sum(progress.numInputRows for progress in queries[-1].recentProgress) < 7:
            assert all(query.isActive for query in queries)
            time.sleep(0.2)
    settings = topic.reader()
    service_job(spark, settings, subscriptions_path, jdbc_url=url).run()

    published_bars = open_topic(f"{settings.sink}/topics/bars").read(spark, BAR_FIELDS)
    stored_bars = read_table_at(spark, f"{settings.sink}/bars", "stored_bars")
    assert_rows_equal(stored_bars.drop("bar_id"), published_bars)
    idle_bars = stored_bars.filter("symbol = 'QUIET'")
    rows = collect_rows(
        idle_bars.selectExpr("bar_id", "unix_seconds(start_time)", "filled_data_count")
    )
    assert len(rows) >= 3
    assert [row[1:] for row in rows] == [(rows[0][1] + n, 1) for n in range(len(rows))]
    assert collect_rows(
        spark.read.jdbc(url, "sec_table_2025_03_10"), "vwap_price_per_sec"
    ) == [(10.0,)]
    assert (
        collect_rows(spark.read.jdbc(url, "MA_table_2025_03_10"), "sma_value")
        == [(10.0,)] * 30
    )


def test_live_service_replay_includes_all_trades_and_heartbeats(spark, odd_dir):
    result = run_live_service(spark, odd_dir).cache()
    assert_matches_sql(
        result.drop("clock_count"), with_input_ctes(ACTIVE_TOTALS_SQL), odd_dir
    )
    counts = dict(collect_rows(result.select("series", "clock_count").distinct()))
    heartbeat_count = counts["per_sec_data"]
    assert (
        heartbeat_count >= 2
        and result.select("series", "clock_count").distinct().count() == 4
    )
    assert [counts[f"{n}_MA_data"] for n in (5, 10, 15)] == [
        heartbeat_count + 4,
        heartbeat_count + 9,
        heartbeat_count + 14,
    ]


def test_slow_frame_replay_adds_no_extra_heartbeats(spark, tables, monkeypatch):
    encode_ticks = ingest.encode_ticks
    trade_batch_times = []
    heartbeats = []

    def encode_with_delay(ticks):
        rows = collect_rows(
            ticks.filter("symbol = 'A'").selectExpr("type", "unix_seconds(tick_time)")
        )
        heartbeats.extend(
            second for tick_type, second in rows if tick_type == "heartbeat"
        )
        if any(tick_type != "heartbeat" for tick_type, _ in rows):
            trade_batch_times.append(time.time())
            time.sleep(2)
        return encode_ticks(ticks)

    monkeypatch.setattr(ingest, "encode_ticks", encode_with_delay)
    data_dir = tables(
        subscriptions=SUBSCRIPTIONS, feed_frames=[frame(trade(0.5, 10.0))]
    )
    bars = run_live_service(spark, data_dir).filter(
        "series = 'per_sec_data' AND sink = 'store'"
    )
    counts = collect_rows(bars, "symbol", "active_count", "clock_count")
    assert counts == [("A", 1, len(heartbeats)), ("QUIET", 0, len(heartbeats))]
    assert len(heartbeats) >= 2 and sorted(heartbeats) == list(
        range(min(heartbeats), max(heartbeats) + 1)
    )
    assert max(heartbeats) <= trade_batch_times[0]


def test_batch_jobs_read_stored_streaming_output(spark, tables, topic, tmp_path):
    subscriptions_path = table_path(
        tables(subscriptions=SUBSCRIPTIONS), "subscriptions"
    )
    trades = [trade(0.1, 10.0, 1), trade(0.9, 20.0, 3), trade(2, 30.0, 2)]
    topic.deliver(*map(frame, trades), table="feed_frames")
    tick_settings = topic.reader("ticks")
    data_dir = f"{tmp_path}/data"
    bar_settings = topic.reader("bars", source=tick_settings.sink)
    ingest_job(spark, tick_settings, subscriptions_path).run()
    archive_settings = topic.reader(
        "archive", source=tick_settings.sink, sink=table_path(data_dir, "ticks")
    )
    run_concurrently(
        tick_archive_job(spark, archive_settings), second_bars_job(spark, bar_settings)
    )
    store_settings = topic.reader(
        "store", source=bar_settings.sink, sink=table_path(data_dir, "stored_bars")
    )
    bar_store_job(spark, store_settings).run()

    rebuilt_bars = collect_rows(
        second_bars(spark, data_dir), "start_time", "vwap_price_per_sec", "size_per_sec"
    )
    assert rebuilt_bars == [(at(0), 17.5, 4), (at(1), 0.0, 0), (at(2), 30.0, 2)]
    averages = collect_rows(
        rolling_averages(spark, data_dir), "start_time", "vwap_price_per_sec", "sma_5"
    )
    assert averages == [(at(0), 17.5, 17.5), (at(1), 0.0, 17.5), (at(2), 30.0, 23.75)]


def test_tick_jobs_accept_json_topic_source(spark, topic):
    ticks = [trade(0, 10.0, 2), trade(1, 12.0, 3), heartbeat(31)]
    # The non-JSON message is synthetic test data.
    topic.deliver(*(message(tick, 5) for tick in ticks), message("not JSON"))
    jobs = [closed_bars_job, bursts_job, quote_board_job, latency_job]
    reader_settings = [topic.reader(job.__name__, until="end_of_input") for job in jobs]
    run_concurrently(
        *(
            job(spark, settings)
            for job, settings in zip(jobs, reader_settings, strict=True)
        )
    )
    bars_sink, bursts_sink, board_sink, latency_sink = (
        settings.sink for settings in reader_settings
    )
    assert collect_rows(
        read_append_sink(spark, bars_sink, CLOSED_BAR_FIELDS), "start_time"
    ) == [(at(0),)]
    assert collect_rows(
        read_append_sink(spark, bursts_sink, BURST_FIELDS), "traded_size"
    ) == [(5,)]
    assert collect_rows(
        read_quote_board(spark, board_sink), "last_price", "last_heartbeat"
    ) == [(12, at(31))]
    assert collect_rows(spark.read.parquet(latency_sink), "tick_count", "max_us") == [
        (2, 5_000_000)
    ]
