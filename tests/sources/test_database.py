"""Test JDBC inserts against the embedded in-memory Derby database bundled with Spark."""

from datetime import datetime
from uuid import uuid4

import pytest

from tests.compare import assert_rows_equal
from tests.rows import MIDNIGHT, make_average, bar, message
from tickengine.plans.store.exports import export_bars_for_database
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.store.daily import average_store_job, bar_store_job


@pytest.fixture
def url():
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


def test_export_writes_one_table_per_day_and_is_idempotent(
    spark, tables, tmp_path, url
):
    bars = [
        bar(0),
        bar(1, symbol="MUCH_TOO_LONG"),
        bar(2, size=2**31),
        bar(3),
        bar(MIDNIGHT),
    ]
    data_dir = tables(bar_messages=map(message, bars))
    for _ in range(2):
        export_report = export_bars_for_database(
            spark, data_dir, str(tmp_path), url, insert_group_size=1
        )
    assert_rows_equal(
        export_report.select("record_id", "row_id", "reject_reason"),
        [
            (1, 1, None),
            (2, None, "too_long"),
            (3, None, "too_large"),
            (4, 2, None),
            (5, 1, None),
        ],
    )
    monday_bars = spark.read.option("preferTimestampNTZ", True).jdbc(
        url, "sec_table_2025_03_10"
    )
    assert len(monday_bars.columns) == 16
    assert_rows_equal(
        monday_bars.select("row_id", "emitted_at"),
        [(1, datetime(2025, 3, 10, 9, 0, 2)), (2, datetime(2025, 3, 10, 9, 0, 5))],
    )
    assert spark.read.jdbc(url, "sec_table_2025_03_11").count() == 1


def test_later_exports_and_streaming_store_append_to_same_table(
    spark, tables, tmp_path, url
):
    def write_bar_messages(*record_ids: int) -> str:
        return tables(bar_messages=[message(bar(n), record_id=n) for n in record_ids])

    export_bars_for_database(spark, write_bar_messages(10, 20), jdbc_url=url)
    export_bars_for_database(spark, write_bar_messages(30), jdbc_url=url)
    source = f"{write_bar_messages(20, 30, 40)}/bar_messages.parquet"
    settings = StreamSettings(
        source, f"{tmp_path}/sink", f"{tmp_path}/state", until="caught_up"
    )
    bar_store_job(spark, settings, url).run()
    stored = spark.read.jdbc(url, "sec_table_2025_03_10").select("row_id", "record_id")
    assert_rows_equal(stored, [(1, 10), (2, 20), (3, 30), (4, 40)])


def test_streaming_store_inserts_each_message_once_even_with_new_checkpoint(
    spark, tables, tmp_path, url
):
    averages = [
        make_average(5, value=1.5),
        make_average(6, symbol="MUCH_TOO_LONG"),
        make_average(7, value=2.5),
    ]
    source = f"{tables(ma_messages=map(message, averages))}/ma_messages.parquet"
    for run_dir in (tmp_path / "first", tmp_path / "second"):
        settings = StreamSettings(
            source, f"{run_dir}/sink", f"{run_dir}/checkpoint", until="caught_up"
        )
        assert average_store_job(spark, settings, url).run()["database_misfits"] == 1
    stored = spark.read.jdbc(url, "MA_table_2025_03_10")
    assert_rows_equal(stored.select("record_id", "sma_value"), [(1, 1.5), (3, 2.5)])
