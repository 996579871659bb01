"""Nightly compaction of the small files that streaming jobs write to the daily stores."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickengine.sources.stores import NULL_PARTITION, PartitionedStore, open_store
from tickengine.sources.tables import table_path

STORE_TABLES = {"bars": "stored_bars", "averages": "stored_averages"}
TARGET_FILE_BYTES = 256 << 20

# This sort order lets single-symbol queries skip most of a day using Parquet statistics.
_SORT_COLUMNS = ("symbol", "start_time")
_REPORT_SCHEMA = pa.schema(
    {"store": pa.string(), "day": pa.string(), "finished": pa.bool_()}
    | dict.fromkeys(["files_before", "files_after"], pa.int64())
)


def compact_stores(
    spark: SparkSession, data_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each finished day of the bar and average stores in place.

    Tables that are plain files rather than stores are skipped. Superseded directories are no
    longer read, and ``PartitionedStore.superseded`` lists them for retention cleanup.
    """
    stores_by_name = {
        name: open_store(spark, table_path(data_dir, table_name))
        for name, table_name in STORE_TABLES.items()
    }
    stores = [(name, store) for name, store in stores_by_name.items() if store]
    return compact_finished_days(spark, stores, file_bytes)


def compact_finished_days(
    spark: SparkSession,
    stores: Sequence[tuple[str, PartitionedStore]],
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact finished days in ``stores`` and report each partition's file count before and after.

    A day is finished once its store has a later day; the null-date partition is never finished.
    Readers always see each row exactly once, concurrent appends are preserved, and a rerun
    rewrites nothing. Superseded directories are removed if the same ``PartitionedStore`` instance
    wrote them.
    """
    report_rows = []
    for name, store in stores:
        day_by_partition = {
            partition: partition.partition("/")[0] for partition in store.parts()
        }
        finished_days = sorted(
            set(day_by_partition.values()) - {NULL_PARTITION}, key=_date_sort_key
        )[:-1]
        for partition, day in day_by_partition.items():
            files_before = len(store.files(partition))
            if day in finished_days:
                store.compact(partition, file_bytes, _SORT_COLUMNS)
            report_rows.append(
                (
                    name,
                    day,
                    day in finished_days,
                    files_before,
                    len(store.files(partition)),
                )
            )
        store.remove_own_superseded()
    report_table = pa.Table.from_struct_array(
        pa.array(report_rows, pa.struct(_REPORT_SCHEMA))
    )
    trade_date_expr = "try_cast(day AS date) AS trade_date"
    return spark.createDataFrame(report_table).selectExpr(
        "store", trade_date_expr, *_REPORT_SCHEMA.names[2:]
    )


def _date_sort_key(day: str) -> list[int]:
    return [int(component) for component in day.rsplit("-", 2)]
