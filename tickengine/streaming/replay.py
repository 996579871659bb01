"""Replay a captured table in place through a streaming job, regardless of row or file order."""

from pyspark.sql import SparkSession

from tickengine.session import SHARED_CODE_CONF, shuffle_partitions
from tickengine.sources.files import Folder
from tickengine.sources.scratch import create_scratch_folder
from tickengine.sources.tables import estimate_decode_tasks, table_path
from tickengine.sources.topics import FolderTopic
from tickengine.streaming.settings import StreamSettings

# Target input bytes per task in each micro-batch; a batch always has at least one file.
BYTES_PER_TASK_CONF = "spark.tickengine.replay.bytesPerTask"
_DEFAULT_BYTES_PER_TASK = 64 << 20
_MAX_FILES_PER_BATCH = 1 << 20


def build_replay_settings(
    spark: SparkSession, data_dir: str, table: str
) -> StreamSettings:
    """Build settings that replay all of ``table`` into a sink in a scratch directory."""
    source = table_path(data_dir, table)
    scratch_dir = create_scratch_folder(spark, "replay")
    input_bytes = Folder(spark, source).total_bytes()
    num_files = len(FolderTopic(source).read(spark).inputFiles())
    batch_bytes = _estimate_tasks_per_batch(spark, input_bytes) * _get_bytes_per_task(
        spark
    )
    return StreamSettings(
        source=source,
        sink=f"{scratch_dir}/sink",
        checkpoint=f"{scratch_dir}/checkpoint",
        until="end_of_input",
        max_per_batch=min(
            max(num_files * batch_bytes // (input_bytes + 1), 1), _MAX_FILES_PER_BATCH
        ),
        min_tasks=(
            None if table == "ticks" else estimate_decode_tasks(spark, input_bytes)
        ),
        spark_conf=build_replay_conf(spark, input_bytes),
    )


def build_replay_conf(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Build the Spark config for a query over a bounded input of known size."""
    return {
        **SHARED_CODE_CONF,
        "spark.sql.shuffle.partitions": str(
            _estimate_tasks_per_batch(spark, input_bytes)
        ),
        # This metric costs an extra lookup per write and is not monitored during a replay.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }


def _get_bytes_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(BYTES_PER_TASK_CONF, str(_DEFAULT_BYTES_PER_TASK)))


def _estimate_tasks_per_batch(spark: SparkSession, input_bytes: int) -> int:
    """Scale the task count to the input size, as each state partition adds per-batch overhead."""
    target_tasks = min(
        shuffle_partitions(spark), input_bytes // _get_bytes_per_task(spark)
    )
    return max(spark.sparkContext.defaultParallelism, target_tasks)
