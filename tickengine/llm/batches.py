"""Run NumPy code on Arrow batches in Spark tasks, using chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickengine.functions.columns import quoted
from tickengine.llm.arrays import sizes_to_bounds, run_bounds

# Small enough that the arrays derived from one chunk of text fit in the CPU cache.
CHUNK_BYTES = 512 << 10

# Spark's default limit is 64 MiB, and each task holds several off-heap copies of a batch.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit, unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused Arrow memory to the OS, since Spark reuses Python workers across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_bounds(sizes_to_bounds(sizes)[:-1] // chunk_bytes).tolist()
    ):
        yield slice(start, end)


def temp_column_name(prefix: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"{prefix}_{uuid4().hex[:12]}"


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string and replace invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.col(quoted(col_name)).cast("string"))


def apply_text_udf(
    col_name: str, schema: pa.Schema, func: Callable[[pa.Array], Mapping[str, Sequence]]
) -> Column:
    """Apply ``func`` to a text column in chunks, returning one struct of ``schema`` per row."""

    def process_batch(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(func(texts[chunk]), schema=schema)
            for chunk in iter_chunks(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, from_arrow_schema(schema))(
        sanitize_utf8(col_name)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns of ``df``, replacing columns of the same name.

    Uses the ``inline`` generator so that a downstream filter does not evaluate the struct twice.
    """
    expanded_df = df.select("*", F.inline(F.array(struct_col)))
    added_names = {name.lower() for name in expanded_df.columns[len(df.columns) :]}
    replaced_cols = [
        df[quoted(name)] for name in df.columns if name.lower() in added_names
    ]
    return expanded_df.drop(*replaced_cols) if replaced_cols else expanded_df


def get_columns(df: DataFrame) -> list[Column]:
    """Return name-based references to the columns of ``df``, for reselecting them after a join."""
    return [F.col(quoted(name)) for name in df.columns]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    schema: pa.Schema,
    func: Callable[[pa.RecordBatch, list[int]], Iterable[pa.RecordBatch]],
    order: Sequence[str] = (),
    min_rows: int = 0,
) -> DataFrame:
    """Apply ``func(batch, bounds)`` to batches of complete groups, grouped by integer ``keys``.

    Each call can process many small groups. Every batch except a task's last has at least
    ``min_rows`` rows. The caller must ensure that each group is in a single partition of ``df``
    and fits in a task's memory.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, keys, min_rows):
            yield from func(batch, _group_bounds(batch, keys))
            del batch
            release_memory()

    limit_arrow_batch_size(df.sparkSession)
    sorted_df = df.sortWithinPartitions(*keys, *order)
    return sorted_df.mapInArrow(process_partition, from_arrow_schema(schema))


def _group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> list[int]:
    return run_bounds(*(batch[key].to_numpy() for key in keys)).tolist()


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that every batch ends on a group boundary."""
    buffer: list[pa.RecordBatch] = []

    def flush_buffer() -> pa.RecordBatch:
        combined_batch = pa.concat_batches(buffer)
        buffer.clear()
        release_memory()
        return combined_batch

    for batch in filter(len, batches):
        last_group_start = _group_bounds(batch, keys)[-2]
        buffer.append(batch[:last_group_start])
        if last_group_start and sum(map(len, buffer)) >= min_rows:
            yield flush_buffer()
        buffer.append(batch[last_group_start:])
    if buffer:
        yield flush_buffer()
