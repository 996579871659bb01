"""Test that the stream clock waits for the backlog, evicts state and never drops rows silently."""

import json
from types import SimpleNamespace

import pytest

from tests.compare import collect_rows
from tests.rows import at, message, trade
from tickengine.schemas import MESSAGE_COLUMNS
from tickengine.sources.backlog import open_backlog
from tickengine.sources.topics import KafkaTopic
from tickengine.streaming.feed.dedupe import UNIQUE_TRADE_FIELDS, dedupe_job
from tickengine.streaming.jobs import LostRowsError
from tickengine.streaming.sinks import read_append_sink


def make_on_time_messages(*seconds: float) -> list[dict]:
    return [message(trade(second), second) for second in seconds]


def read_emitted_tick_times(spark, settings) -> list:
    trades = read_append_sink(spark, settings.sink, UNIQUE_TRADE_FIELDS)
    return [tick_time for (tick_time,) in collect_rows(trades, "tick_time")]


def test_unread_old_file_delays_state_eviction_until_processed(spark, topic):
    for second in (1000, 2000, 3000, 0, 4000):
        topic.deliver(*make_on_time_messages(second))
    settings = topic.reader(max_per_batch=1)
    with dedupe_job(spark, settings).running() as (query,):
        query.awaitTermination()
    state_row_counts = [
        state.numRowsTotal
        for batch in query.recentProgress
        for state in batch.stateOperators
    ]
    assert (state_row_counts[:4], state_row_counts[-1]) == ([1, 2, 3, 4], 1)
    assert read_emitted_tick_times(spark, settings) == [
        at(0),
        at(1000),
        at(2000),
        at(3000),
    ]


def test_message_for_closed_window_fails_every_run_unless_data_loss_is_tolerated(
    spark, topic
):
    topic.deliver(*make_on_time_messages(1000))
    dedupe_job(spark, topic.reader()).run()
    topic.deliver(*make_on_time_messages(0))
    for _ in range(2):
        with pytest.raises(LostRowsError):
            dedupe_job(spark, topic.reader()).run()
    dedupe_job(spark, topic.reader(tolerate_data_loss=True)).run()


def test_kafka_backlog_queries_only_lagging_partitions(spark):
    # The broker name is a placeholder.
    topic = KafkaTopic("one:9092", "ticks")
    latest_offsets = {"ticks": {"0": 9, "1": 9, "2": 5000}}
    options = topic.next_unread_options(
        [({}, None), ({"ticks": {"0": 9, "1": 4, "2": 0}}, latest_offsets)]
    )
    assert [json.loads(options[name])["ticks"] for name in list(options)[1:]] == [
        [1, 2],
        {"1": 4, "2": 0},
        {"1": 9, "2": 1000},
    ]
    sources = [{"endOffset": latest_offsets, "latestOffset": latest_offsets}]
    caught_up_progress = SimpleNamespace(json=json.dumps({"sources": sources}))
    backlog = open_backlog(spark, "kafka://one:9092/ticks", MESSAGE_COLUMNS)
    assert backlog.earliest(7, caught_up_progress) == 7
