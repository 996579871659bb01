"""Test the side outputs that batch jobs write in addition to the rows they return."""

import json
from datetime import datetime

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import MIDNIGHT, TAIPEI, at, make_average, bar, message, trade
from tickengine.plans.feed.decoding import (
    TOPIC_TABLES,
    parse_tick_messages,
    quarantine_bad_messages,
)
from tickengine.plans.quality.bad_prints import clip_bad_prints
from tickengine.plans.quality.store_rules import validate_stored_bars
from tickengine.plans.store.exports import (
    export_bars_for_database,
    republish_stored_averages,
    republish_stored_bars,
)
from tickengine.plans.store.loading import (
    backfill_store_from_ticks,
    upsert_bars_into_store,
)
from tickengine.plans.store.repairs import merge_split_averages, merge_split_bars
from tickengine.schemas import JSON_NAMES, STORED_TO_MESSAGE_NAMES
from tickengine.sources.tables import read_table, read_table_at
from tickengine.streaming.store.daily import upsert_averages_into_store


def list_revisions(store_path) -> list[str]:
    return sorted(
        f"{path.parent.name[-2:]}:{path.name[-1]}"
        for path in store_path.glob("*/revision=*")
    )


def test_archived_and_skipped_tick_counts_sum_to_topic_total(spark, odd_dir, tmp_path):
    archived_count = parse_tick_messages(spark, odd_dir, str(tmp_path)).count()
    total = read_table(spark, odd_dir, "tick_messages").count()
    counts = json.loads((tmp_path / "counts.json").read_text())
    assert counts == {"archived": archived_count, "left_out": total - archived_count}


def test_valid_and_quarantined_counts_sum_to_topic_totals(spark, odd_dir, tmp_path):
    quarantine = quarantine_bad_messages(spark, odd_dir, str(tmp_path))
    quarantined_counts = dict(quarantine.groupBy("topic").count().collect())
    counts = json.loads((tmp_path / "counts.json").read_text())
    for topic, table in TOPIC_TABLES.items():
        assert counts[f"{topic}_unusable"] == quarantined_counts[topic]
        total = read_table(spark, odd_dir, table).count()
        assert counts[f"{topic}_usable"] == total - quarantined_counts[topic]


def test_valid_bars_are_written_separately_from_violations(spark, tables, tmp_path):
    data_dir = tables(
        stored_bars=[bar(0), bar(0), bar(1, size=-1, end_time=at(9)), bar(2, size=0)]
    )
    violations = validate_stored_bars(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        violations.select("bar_id", "rule"),
        [(1, "repeated_key"), (3, "bad_size"), (3, "bad_span")],
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/bars/verdict=sound"), "bar_id"
    ) == [(2,), (4,)]


def test_clipped_trades_are_quarantined(spark, tables, tmp_path):
    ticks = [trade(second, 99.0 + second % 3) for second in range(60)]
    ticks += [trade(9, 1e3), trade(9, 1e6)]
    daily_stats = clip_bad_prints(spark, tables(ticks=ticks), str(tmp_path))
    assert_rows_equal(
        daily_stats.select("dropped_count", "rounds", "clean_vwap"), [(2, 2, 100.0)]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/quarantine"), "price") == [
        (1e3,),
        (1e6,),
    ]


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tables, tmp_path
):
    data_dir = tables(
        stored_bars=[bar(0, 1.0), bar(1, 1.0), bar(MIDNIGHT, 1.0), bar(5, symbol=None)],
        bar_messages=map(
            message, [bar(0, 2.0), bar(1, 2.0, emitted_at=None), bar(2, 2.0), "{}"]
        ),
    )
    expected = [
        (at(0), "updated", 2.0),
        (at(1), "kept", 1.0),
        (at(2), "inserted", 2.0),
        (at(MIDNIGHT), "kept", 1.0),
    ]
    for _ in range(2):
        store = upsert_bars_into_store(spark, data_dir, str(tmp_path))
        assert_rows_equal(
            store.select("start_time", "action", "vwap_price_per_sec"), expected
        )
    assert list_revisions(tmp_path / "bars") == ["10:0", "10:1", "10:2", "11:0"]
    null_key_rows = spark.read.parquet(f"{tmp_path}/keyless").select(
        "source_id", "is_message"
    )
    assert_rows_equal(null_key_rows.distinct(), [(4, False), (4, True)])


def test_upsert_accepts_message_dated_in_year_10000(spark, tables):
    far_future = {"start_time": "9999-12-31T23:59:59Z"}
    data_dir = tables(
        bar_messages=[message(bar(0, **far_future))],
        ma_messages=[message(make_average(5, **far_future))],
    )
    for upsert in (upsert_bars_into_store, upsert_averages_into_store):
        assert collect_rows(upsert(spark, data_dir).selectExpr("year(trade_date)")) == [
            (10000,)
        ]


def test_export_rerun_removes_corrected_row_from_rejects(spark, tables, tmp_path):
    for symbol, reason in [("A" * 11, "too_long"), ("A", None), ("A" * 11, "too_long")]:
        data_dir = tables(bar_messages=[message(bar(0, symbol=symbol))])
        export_report = export_bars_for_database(spark, data_dir, str(tmp_path))
        assert collect_rows(export_report, "record_id", "reject_reason") == [
            (1, reason)
        ]


def test_republish_rerun_adds_newly_stored_rows(spark, tables, tmp_path):
    for count in (1, 3):
        data_dir = tables(stored_bars=map(bar, range(count)))
        published = republish_stored_bars(spark, data_dir, str(tmp_path))
        assert collect_rows(published, "bar_id") == [(n + 1,) for n in range(count)]


def test_archives_and_repaired_stores_are_readable_as_source_tables(
    spark, tables, tmp_path
):
    data_dir = tables(
        tick_messages=[message(trade(1, 10.0, 2), arrived=1)],
        ticks=[trade(1, 10.0, 2)],
        stored_bars=[bar(0, 100.0), bar(0, 104.0)],
        stored_averages=[make_average(5, value=1.0), make_average(5, value=2.0)],
    )
    parse_tick_messages(spark, data_dir, str(tmp_path))
    archive = read_table_at(spark, f"{tmp_path}/ticks", "ticks")
    assert_rows_equal(archive, read_table(spark, data_dir, "ticks"))
    for repair in (merge_split_bars, merge_split_bars, merge_split_averages):
        repair(spark, data_dir, str(tmp_path))
    bars = read_table_at(spark, f"{tmp_path}/bars", "stored_bars")
    assert collect_rows(bars, "bar_id", "end_time", "price_change_percentage") == [
        (2, at(1), 2.0)
    ]
    averages = read_table_at(spark, f"{tmp_path}/averages", "stored_averages")
    assert collect_rows(averages, "sma_5", "data_count") == [(1.5, 2)]
    with pytest.raises(ValueError, match="lacks the columns tick_id"):
        read_table_at(spark, f"{tmp_path}/bars", "ticks")


def test_backfill_replaces_whole_partitions_and_is_idempotent(spark, tables, tmp_path):
    data_dir = tables(
        stored_bars=[bar(0, symbol="B"), bar(MIDNIGHT), bar(MIDNIGHT)],
        ticks=[trade(7.5)],
    )
    expected = [("rebuilt", at(7)), ("stored", at(MIDNIGHT)), ("stored", at(MIDNIGHT))]
    for _ in range(2):
        store = backfill_store_from_ticks(spark, data_dir, str(tmp_path))
        assert_rows_equal(store.select("origin", "start_time"), expected)
    assert list_revisions(tmp_path / "bars") == ["10:0", "10:1", "10:2", "11:0"]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (republish_stored_bars, "stored_bars"),
        (republish_stored_averages, "stored_averages"),
    ],
)
def test_republished_messages_match_stored_rows(spark, odd_dir, tmp_path, job, table):
    def to_json_value(value: object) -> object:
        is_timestamp = isinstance(value, datetime)
        return (
            value.astimezone(TAIPEI).isoformat(timespec="milliseconds")
            if is_timestamp
            else value
        )

    field_names = {**JSON_NAMES, **STORED_TO_MESSAGE_NAMES}
    expected = []
    for row in (
        read_table(spark, odd_dir, table)
        .filter("symbol IS NOT NULL")
        .toArrow()
        .to_pylist()
    ):
        (_, row_id), *columns = row.items()
        fields = {
            field_names.get(name, name): to_json_value(v)
            for name, v in columns
            if v is not None
        }
        expected.append(
            (row_id, row["symbol"], fields, len(fields), fields.get("start"))
        )

    job(spark, odd_dir, str(tmp_path))
    rerun_rows = collect_rows(job(spark, odd_dir, str(tmp_path)))
    actual = [(i, key, json.loads(value), *rest) for i, key, value, *rest in rerun_rows]
    assert actual == sorted(expected)
