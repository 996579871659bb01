"""Read and write plain Parquet tables."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns, quoted
from tickengine.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS, to_ddl
from tickengine.sources.files import Folder
from tickengine.sources.stores import open_store

# Spark does not create input splits smaller than this, however expensive the rows are to process.
_MIN_SPLIT_BYTES = 4 << 20
# Below this size, decoding in a single task is faster than a shuffle.
_REPARTITION_THRESHOLD_BYTES = 512 << 10


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single file or a folder of files."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables with its declared schema."""
    return read_table_at(spark, table_path(data_dir, name), name)


def read_table_at(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet data or store at ``path`` and cast it to the schema of table ``name``.

    A missing required column is an error, since reading it as null would silently empty every result.
    """
    fields = TABLE_SCHEMAS[name]
    try:
        store = open_store(spark, path)
        df = store.read() if store else spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(to_ddl(fields)).parquet(path)
    missing_cols = [column for column in fields if column not in df.columns]
    if missing_required := [
        column
        for column in missing_cols
        if column not in OPTIONAL_COLUMNS.get(name, ())
    ]:
        raise ValueError(
            f"{path} lacks the columns {', '.join(missing_required)} of the table {name}"
        )
    casts = {
        c: f"cast({'NULL' if c in missing_cols else c} AS {dtype})"
        for c, dtype in fields.items()
    }
    return df.select(*alias_columns(**casts))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning if needed so that JSON decoding or encoding uses every core."""
    df = read_table(spark, data_dir, name)
    num_partitions = estimate_decode_tasks(
        spark, Folder(spark, table_path(data_dir, name)).total_bytes()
    )
    return df.repartition(num_partitions, df.columns[0]) if num_partitions else df


def estimate_decode_tasks(spark: SparkSession, table_bytes: int) -> int | None:
    """Return the task count for decoding a table's JSON, or None if its input splits suffice.

    JSON compresses so well that a table too small to split can still take seconds to decode.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if _REPARTITION_THRESHOLD_BYTES <= table_bytes < num_cores * _MIN_SPLIT_BYTES
        else None
    )


def write_table(df: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten."""
    df.write.partitionBy(*split_by).parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.selectExpr(*map(quoted, df.columns))
