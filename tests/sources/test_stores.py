"""Test that writes to file-based stores can be retried safely after a crash."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_rows_equal
from tests.rows import create_df
from tickengine.sources.files import Folder
from tickengine.sources.scratch import materialize, replace_materialized
from tickengine.sources.stores import PartitionedStore, append_batch, read_batches
from tickengine.sources.tables import write_table

SCHEMA = "value bigint, trade_date date"
MONDAY = date(2025, 3, 10)
TUESDAY = date(2025, 3, 11)


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = PartitionedStore(spark, str(tmp_path), SCHEMA)
    seeded_store.load_once(
        create_df(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY), (3, None)])
    )
    return seeded_store


def test_write_replaces_only_affected_partitions(spark, store, tmp_path):
    store.write(create_df(spark, SCHEMA, [(20, TUESDAY)]))
    store.load_once(create_df(spark, SCHEMA, [(99, MONDAY)]))
    assert_rows_equal(store.read(), [(1, MONDAY), (20, TUESDAY), (3, None)])
    assert_rows_equal(store.read([TUESDAY], before=1), [(2, TUESDAY)])
    assert_rows_equal(store.read_log([TUESDAY]), [(2, TUESDAY, 0), (20, TUESDAY, 1)])
    assert store.superseded() == [f"{tmp_path}/trade_date={TUESDAY}/revision=0"]


def test_revisions_are_ordered_numerically(spark, store):
    for revision in (9, 10):
        store.write(create_df(spark, SCHEMA, [(revision, MONDAY)]), revision)
    assert_rows_equal(store.read([MONDAY]), [(10, MONDAY)])


def test_failed_write_leaves_partitions_unchanged(spark, store, tmp_path):
    paths_before = sorted(tmp_path.glob("trade_date=*/**/*"))
    with pytest.raises(PySparkException):
        store.write(
            store.read().selectExpr(
                "IF(value = 2, raise_error('lost'), 0L) value", "trade_date"
            )
        )
    assert sorted(tmp_path.glob("trade_date=*/**/*")) == paths_before


def test_retry_completes_partially_committed_write(spark, store, monkeypatch):
    df = create_df(spark, SCHEMA, [(10, MONDAY), (20, TUESDAY)])
    original_rename = Folder.rename

    def rename_only_monday(folder, source, target):
        if str(TUESDAY) in target:
            raise OSError("storage is down")
        original_rename(folder, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is down"
    ):
        patch.setattr(Folder, "rename", rename_only_monday)
        store.write(df, revision=1)
    assert_rows_equal(store.read(), [(10, MONDAY), (2, TUESDAY), (3, None)])
    store.write(df, revision=1)
    assert_rows_equal(store.read_log().filter("revision = 1").drop("revision"), df)


def test_append_batch_ignores_duplicate_batch_id(spark, tmp_path):
    for value, batch_id in [(1, 0), (2, 1), (3, 1)]:
        append_batch(
            create_df(spark, "value bigint", [(value,)]), str(tmp_path), batch_id
        )
    assert_rows_equal(
        read_batches(spark, str(tmp_path), "value bigint"), [(1, 0), (2, 1)]
    )


def test_existing_table_is_never_overwritten(spark, tmp_path):
    table = write_table(spark.range(2), f"{tmp_path}/table")
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), f"{tmp_path}/table")
    assert table.count() == 2


def test_replace_materialized_deletes_only_scratch_tables(spark, tmp_path):
    source_df = write_table(spark.range(2), f"{tmp_path}/table")
    scratch_df = replace_materialized(source_df, source_df, "test")
    scratch_files = [Path(uri.removeprefix("file:")) for uri in scratch_df.inputFiles()]
    assert (
        replace_materialized(scratch_df, scratch_df, "test").count()
        == source_df.count()
        == 2
    )
    assert not any(path.exists() for path in scratch_files)


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(2), "test").inputFiles()
    )
