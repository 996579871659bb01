"""Test when and how streaming bars and averages are emitted. Malformed messages are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime

from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.rows import at, bar, frame, heartbeat, message, trade
from tickengine.definitions import load_job_sql
from tickengine.operators.messages import decode_averages, decode_bars
from tickengine.session import temporary_conf
from tickengine.sources.tables import table_path
from tickengine.sources.topics import open_topic
from tickengine.streaming.bars.averaging import (
    moving_averages_job,
    read_final_averages,
    stream_moving_averages,
    ticks_to_averages_job,
    unrounded_averages_job,
)
from tickengine.streaming.bars.building import (
    CLOSED_BAR_FIELDS,
    closed_bars_job,
    second_bars_job,
)
from tickengine.streaming.replay import BYTES_PER_TASK_CONF, build_replay_settings
from tickengine.streaming.sinks import read_append_sink
from tickengine.streaming.store.service import read_averages, read_bars, service_job


def test_late_tick_reemits_bar_aggregated_over_full_second(spark, topic):
    started_at = datetime.now(UTC)
    settings = topic.reader()
    topic.deliver(message(trade(0.1, 10.0, 1)), message("not JSON"))
    assert second_bars_job(spark, settings).run()["ticks_unreadable"] == 1
    topic.deliver(message(trade(0.2, 20.0, 3), arrived=9000))
    assert second_bars_job(spark, settings).run()["ticks_accepted"] == 1

    bars = decode_bars(open_topic(settings.sink).read(spark))
    published = collect_rows(
        bars, "record_id", "emitted_at", "msg_key", "vwap_price_per_sec"
    )
    assert [row[2:] for row in published] == [(b"A", 10.0), (b"A", 17.5)]
    assert started_at < published[0][1] < published[1][1] < datetime.now(UTC)
    rejects = spark.read.parquet(settings.rejects_folder)
    assert_rows_equal(
        rejects.select("record_id", "msg_value", "reason"),
        [(2, b"not JSON", "not_object")],
    )


def test_bars_are_time_ordered_per_symbol_within_batch(spark, topic):
    ticks = [
        trade(second * 37 % 100, symbol=symbol)
        for second in range(100)
        for symbol in "ABC"
    ]
    topic.deliver(*map(message, ticks))
    settings = topic.reader()
    second_bars_job(spark, settings).run()
    bars = decode_bars(open_topic(settings.sink).read(spark))
    start_times = [
        start for _, _, start in collect_rows(bars, "symbol", "record_id", "start_time")
    ]
    assert start_times == [at(second) for second in range(100)] * 3


def test_ticks_beyond_allowed_lateness_are_rejected(spark, topic):
    settings = topic.reader()
    topic.deliver(
        message(trade(0, size=1), arrived=600), message(trade(0, size=2), arrived=601)
    )
    second_bars_job(spark, settings, revise_for_seconds=600).run()
    assert collect_rows(
        decode_bars(open_topic(settings.sink).read(spark)), "size_per_sec"
    ) == [(1,)]
    rejects = spark.read.parquet(settings.rejects_folder)
    assert collect_rows(rejects, "record_id", "reason") == [(2, "late")]


def test_future_dated_tick_does_not_close_bars_early(spark, topic):
    settings = topic.reader()

    def run_and_collect_bars(*ticks: dict) -> list[tuple]:
        topic.deliver(*ticks, table="ticks")
        closed_bars_job(spark, settings).run()
        bars = read_append_sink(spark, settings.sink, CLOSED_BAR_FIELDS)
        return collect_rows(bars, "start_time", "size_per_sec")

    assert run_and_collect_bars(trade(0, size=1), trade(5000, received_at=at(1))) == []
    assert run_and_collect_bars(trade(0, size=2, received_at=at(30))) == []
    assert run_and_collect_bars(
        heartbeat(40), trade(0, size=4, received_at=at(40))
    ) == [(at(0), 3)]


def test_final_averages_are_published_exactly_once(spark, odd_dir):
    with temporary_conf(spark, {BYTES_PER_TASK_CONF: "30000"}):
        settings = build_replay_settings(spark, odd_dir, "bar_messages")
    moving_averages_job(spark, settings, final_only=True).run()
    averages = read_final_averages(spark, settings.sink)
    assert_matches_sql(averages, load_job_sql(stream_moving_averages), odd_dir)
    messages = decode_averages(open_topic(settings.sink).read(spark))
    assert_rows_equal(
        messages.filter("string(msg_key) = symbol").select(*averages.columns), averages
    )


def test_unrounded_averages_job_emits_null_keys_and_can_print_input(spark, topic):
    topic.deliver(message(bar(0, 1 / 3), 2))
    settings = topic.reader()
    with unrounded_averages_job(
        spark, settings, [1], print_input=True
    ).running() as queries:
        for query in queries:
            query.awaitTermination()
    assert "Console" in queries[-1].lastProgress.sink.description
    averages = decode_averages(open_topic(settings.sink).read(spark))
    assert collect_rows(averages, "msg_key", "start_time", "sma_value") == [
        (None, at(1), 1 / 3)
    ]


def test_chained_job_publishes_same_bars_as_standalone_job(spark, topic, tmp_path):
    ticks = [
        trade(0.1, 10.0, 1),
        trade(0.2, 20.0, 3, volume=4),
        heartbeat(1),
        trade(3, type=None),
    ]
    topic.deliver(*map(message, ticks))
    chained = topic.reader("chained", until="end_of_input")
    standalone = topic.reader("alone")
    ticks_to_averages_job(spark, chained, bar_sink=f"{tmp_path}/bars").run()
    second_bars_job(spark, standalone).run()
    actual, expected = (
        decode_bars(open_topic(address).read(spark).select("msg_key", "msg_value"))
        for address in (f"{tmp_path}/bars", standalone.sink)
    )
    assert_rows_equal(
        actual.drop("msg_value", "emitted_at"), expected.drop("msg_value", "emitted_at")
    )
    assert actual.count() == 3


def test_service_writes_only_rows_changed_by_late_trade(spark, tables, topic):
    subscriptions_path = table_path(
        tables(subscriptions=[{"symbol": "A", "msg_partition": 0}]), "subscriptions"
    )
    settings = topic.reader()
    topic.deliver(
        frame(trade(0, 10.0)), frame(trade(60, 30.0), 60), table="feed_frames"
    )
    service_job(spark, settings, subscriptions_path, "between_trades").run()
    topic.deliver(frame(trade(2, 20.0), 900), table="feed_frames")
    drain_settings = replace(settings, until="end_of_input")
    service_job(spark, drain_settings, subscriptions_path, "between_trades").run()

    bars = read_bars(spark, settings.sink)
    assert collect_rows(bars, "start_time", "yesterday_price") == [
        (at(s), 200.0) for s in range(61)
    ]
    windows = read_averages(spark, settings.sink).filter(
        "ma_type = '5_MA_data' AND sma_value = 15"
    )
    assert collect_rows(windows, "start_time") == [(at(-2),), (at(-1),), (at(0),)]
    revised_averages = spark.read.parquet(f"{settings.sink}/averages").filter(
        "revision = 1"
    )
    assert revised_averages.count() == 5 + 10 + 15
