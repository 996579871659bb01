"""Tests for starting offsets, rate limiting, retries and end-of-input handling."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.rows import TODAY, message, trade
from tickengine.streaming import sinks
from tickengine.streaming.feed.dedupe import dedupe_job
from tickengine.streaming.feed.monitors import (
    day_totals_job,
    read_day_totals,
    read_receipts,
    receipts_job,
)
from tickengine.streaming.settings import StreamSettings


@pytest.fixture
def failing_writes(monkeypatch) -> list[str]:
    """Inject one failure per entry in the returned list, 'before' or 'after' a sink write."""
    failures, append_batch = [], sinks.append_batch

    def append_or_fail(*args):
        failure = failures.pop() if failures else None
        if failure != "before":
            append_batch(*args)
        if failure:
            raise OSError("storage is down")

    monkeypatch.setattr(sinks, "append_batch", append_or_fail)
    return failures


def test_start_latest_skips_existing_messages_only_on_first_run(spark, topic):
    reader_settings = [
        topic.reader(start, start=start) for start in ("earliest", "latest")
    ]
    for first_arrival, second_arrival in [(10, 10), (9, 10)]:
        topic.deliver(message("abc", first_arrival), message(None, second_arrival))
        for settings in reader_settings:
            receipts_job(spark, settings).run()
    assert_rows_equal(read_receipts(spark, reader_settings[0].sink), [(0, 4, 6, 1, 4)])
    assert_rows_equal(read_receipts(spark, reader_settings[1].sink), [(0, 2, 3, 3, 4)])


def test_max_per_batch_limits_batch_size(spark, topic):
    for _ in range(3):
        topic.deliver(message("abc"))
    settings = topic.reader(max_per_batch=2)
    receipts_job(spark, settings).run()
    assert_rows_equal(
        spark.read.parquet(settings.sink).select("batch", "message_count"),
        [(0, 2), (1, 3)],
    )


def test_live_job_processes_new_messages(spark, topic):
    settings = topic.reader(until="stopped")
    with receipts_job(spark, settings).running() as (query,):
        topic.deliver(message("abc"))
        query.processAllAvailable()
    assert not query.isActive
    assert_rows_equal(read_receipts(spark, settings.sink), [(0, 1, 3, 1, 1)])


def test_failed_write_is_retried_idempotently(spark, topic, failing_writes):
    topic.deliver(message(trade(0, size=2)), message(trade(1, size=3)), message("{}"))
    failing_writes += ["after", "before"]
    settings = topic.reader(retries=2)
    day_totals_job(spark, settings).run()
    assert not failing_writes
    assert_rows_equal(
        read_day_totals(spark, settings.sink),
        [("A", TODAY, 2, 5, 2), (None, None, 1, 0, 3)],
    )


def test_job_fails_after_max_retries_and_reprocesses_batch_on_restart(
    spark, topic, failing_writes
):
    topic.deliver(message(trade(0, size=2)))
    failing_writes += ["before", "before"]
    settings = topic.reader(retries=1)
    with pytest.raises(StreamingQueryException, match="storage is down"):
        day_totals_job(spark, settings).run()
    assert not spark.streams.active
    day_totals_job(spark, settings).run()
    assert_rows_equal(read_day_totals(spark, settings.sink), [("A", TODAY, 1, 2, 1)])


def test_checkpoint_cannot_resume_after_end_of_input(spark, topic):
    conf_before = spark.conf.getAll
    dedupe_job(spark, topic.reader(until="end_of_input")).run()
    assert spark.conf.getAll == conf_before
    with pytest.raises(ValueError, match="closed its windows"):
        dedupe_job(spark, topic.reader()).run()


@pytest.mark.parametrize(
    "change", [{"start": "middle"}, {"until": "noon"}, {"lateness_seconds": -1}]
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        StreamSettings("source", "sink", "checkpoint", **change)
