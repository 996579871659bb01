"""Tests that file listing, reads and writes per micro-batch do not grow with the batch count."""

from pathlib import Path

import pyarrow.dataset as ds

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import TODAY, at, make_average, bar, create_df, message
from tickengine.operators.messages import decode_averages
from tickengine.sources.topics import open_topic
from tickengine.streaming import history
from tickengine.streaming.bars.averaging import revised_averages_job
from tickengine.streaming.history import KeyedTable, append_and_get_history
from tickengine.streaming.store.daily import AVERAGE_UPSERT, average_upsert_job


def test_batch_reads_only_nearby_period_partitions(spark, tmp_path):
    def append_row(batch_id: int, second: int):
        df = create_df(
            spark, "symbol string, start_time timestamp", [("A", at(second))]
        )
        return append_and_get_history(df, str(tmp_path), batch_id, reach=14)

    assert [len(append_row(n, 300 + 600 * n).inputFiles()) for n in range(5)] == [0] * 5
    append_row(5, 595)
    late_row_history = append_row(6, 609)
    assert_rows_equal(late_row_history, [("A", at(595))])
    assert len(late_row_history.inputFiles()) == 3


def test_keyed_table_writes_deltas_and_reads_one_generation(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(history, "BATCHES_PER_SNAPSHOT", 3)
    schema = "key bigint, trade_date date, value bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key", "trade_date"])
    days = [str(TODAY)]
    table.update(
        create_df(spark, schema, [(key, TODAY, 0) for key in range(9)]), 0, days
    )
    for batch_id in (1, 2, 3, 3, 4, 10):
        table.update(
            create_df(spark, schema, [(batch_id % 9, TODAY, batch_id)]), batch_id, days
        )

    row_counts = (
        ds.dataset(tmp_path, partitioning="hive").to_table()["revision"].value_counts()
    )
    assert dict(
        zip(*(array.to_pylist() for array in row_counts.flatten()), strict=True)
    ) == {
        0: 9,
        1: 1,
        2: 1,
        3: 9,
        4: 1,
        10: 9,
    }
    values = [value for _, value in collect_rows(table.read(days), "key", "value")]
    assert values == [0, 10, 2, 3, 4, 0, 0, 0, 0]
    assert all(
        "generation=1/" in path for path in table.read(days, before=10).inputFiles()
    )


def test_revised_bar_counts_once_and_republishes_only_affected_windows_in_order(
    spark, topic
):
    settings = topic.reader(max_per_batch=1)
    topic.deliver(*(message(bar(second, 10.0)) for second in (601, 2000, 599, 600)))
    topic.deliver(message(bar(599, 40.0), arrived=90_000))
    revised_averages_job(spark, settings, horizons=[3]).run()
    republished = decode_averages(open_topic(f"{settings.sink}/batch=1").read(spark))
    rows = collect_rows(
        republished, "record_id", "start_time", "sma_value", "window_data_count"
    )
    assert [row[1:] for row in rows] == [
        (at(597), 40, 1),
        (at(598), 25, 2),
        (at(599), 20, 3),
    ]


def test_upsert_rewrites_only_affected_partition_and_deletes_old_revisions(
    spark, topic
):
    settings = topic.reader(max_per_batch=1)
    topic.deliver(message(make_average(60)), message(make_average(660)))
    for bar_count in (2, 3, 4):
        topic.deliver(message(make_average(660, bars=bar_count)))
    average_upsert_job(spark, settings).run()
    revision_dirs = sorted(Path(settings.sink).glob("trade_date=*/period=*/revision=*"))
    assert [path.name for path in revision_dirs] == [
        "revision=0",
        "revision=2",
        "revision=3",
    ]
    stored_averages = AVERAGE_UPSERT.store(spark, settings.sink).read()
    assert collect_rows(stored_averages, "end_time", "data_count") == [
        (at(60), 1),
        (at(660), 4),
    ]
