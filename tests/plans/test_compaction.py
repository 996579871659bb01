"""Test that completed date partitions are compacted without losing or duplicating rows."""

from datetime import timedelta

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import TODAY, at, create_df
from tickengine.plans.store.compaction import compact_finished_days, compact_stores
from tickengine.sources.files import Folder
from tickengine.sources.stores import PartitionedStore

SCHEMA = "value bigint, symbol string, start_time timestamp, trade_date date"
TOMORROW = TODAY + timedelta(1)


def create_daily_df(spark, value: int, trade_dates=(TODAY, TOMORROW, None)):
    return create_df(
        spark, SCHEMA, [(value, None, at(0), trade_date) for trade_date in trade_dates]
    )


@pytest.fixture
def store(spark, tmp_path):
    bar_store = PartitionedStore(spark, f"{tmp_path}/stored_bars.parquet", SCHEMA)
    for value in range(3):
        bar_store.append(create_daily_df(spark, value), revision=value)
    return bar_store


def read_today_values(store: PartitionedStore) -> list[int]:
    return [value for (value,) in collect_rows(store.read([TODAY]), "value")]


def test_compaction_rewrites_only_completed_partitions_and_is_idempotent(
    spark, store, tmp_path
):
    rows_before = collect_rows(store.read())
    report_df = compact_finished_days(spark, [("bars", store)]).drop("store")
    assert_rows_equal(
        report_df, [(TODAY, True, 3, 1), (TOMORROW, False, 3, 3), (None, False, 3, 3)]
    )
    assert collect_rows(store.read()) == rows_before
    files = sorted(tmp_path.rglob("part-*.parquet"))
    assert len(files) == 7
    compact_finished_days(spark, [("bars", store)])
    assert sorted(tmp_path.rglob("part-*.parquet")) == files


def test_preserves_concurrent_and_later_appends_and_ignores_replayed_batch(
    spark, store, monkeypatch
):
    original_rename = Folder.rename

    def append_then_rename(folder, source, target):
        monkeypatch.undo()
        store.append(create_daily_df(spark, 3, [TODAY]))
        assert read_today_values(store) == [0, 1, 2, 3]
        original_rename(folder, source, target)

    monkeypatch.setattr(Folder, "rename", append_then_rename)
    compact_finished_days(spark, [("bars", store)])
    store.append(create_daily_df(spark, 2), revision=2)
    assert read_today_values(store) == [0, 1, 2, 3]
    compact_finished_days(spark, [("bars", store)])
    store.append(create_daily_df(spark, 4))
    assert read_today_values(store) == [0, 1, 2, 3, 4]


def test_superseded_files_from_another_run_await_retention_cleanup_and_are_not_read(
    spark, store, tmp_path
):
    assert (
        compact_stores(spark, str(tmp_path))
        .filter("files_after < files_before")
        .count()
        == 1
    )
    assert len(store.superseded()) == 3
    assert read_today_values(store) == [0, 1, 2]
