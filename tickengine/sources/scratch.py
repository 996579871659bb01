"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickengine.session import temporary_conf
from tickengine.sources.files import Folder
from tickengine.sources.tables import write_table

# Delete shuffle files as soon as a table is written instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary_child(
        f"tickengine-{label}"
    )


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder if it is not set."""
    return output_dir or create_scratch_folder(spark, "output")


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, for reuse and to truncate lineage."""
    folder = Folder(
        frame.sparkSession, create_scratch_folder(frame.sparkSession, label)
    )
    with temporary_conf(frame.sparkSession, _SHUFFLE_CLEANUP_CONF):
        materialized_df = write_table(frame, f"{folder.path}/rows")
    _SCRATCH_FOLDERS[materialized_df] = folder
    return materialized_df


def replace_materialized(old_df: DataFrame, new_df: DataFrame, label: str) -> DataFrame:
    """Materialize ``new_df``, then delete the scratch data of ``old_df``, if it has any."""
    materialized_df = materialize(new_df, label)
    release_materialized(old_df)
    return materialized_df


def release_materialized(*tables: DataFrame) -> None:
    """Delete the scratch data of any ``tables`` that were created by ``materialize``."""
    for table in tables:
        if folder := _SCRATCH_FOLDERS.pop(table, None):
            folder.remove("rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block and unpersist it on exit."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickengine-"))
    return sc.getCheckpointDir()
