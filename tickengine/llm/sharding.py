"""Size-bounded sharding using extendible hashing.

See Fagin et al., "Extendible Hashing: A Fast Access Method for Dynamic Files" (1979). A bucket
holds the rows whose key hashes share a bit prefix. It is split on the next bit only while it
exceeds the byte limit, so as a corpus grows, shards that still fit keep their names and rows.

A prefix is encoded as an integer with a leading 1 bit: bucket 1 is the root, and ``b`` splits into
``2b`` and ``2b + 1``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickengine.functions.columns import alias_columns, quoted
from tickengine.llm.batches import temp_column_name, with_struct_fields
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize
from tickengine.sources.tables import write_table

SHARD_BYTES = 64 << 20

_HASH_BITS = 62
# Extra directory bits beyond what uniformly sized buckets would need.
_SPARE_BITS = 4


def assign_shards(
    documents: DataFrame,
    shard_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    column: str = "text",
) -> DataFrame:
    """Assign each row to a ``shard`` of at most ``shard_bytes`` and add its text size, ``n_bytes``.

    ``bucket`` is the row's ``depth``-bit hash prefix and normally determines the shard name. Rows
    with equal keys, including nulls, share a hash and cannot be separated by splitting. If they
    exceed the limit, they go to overflow shards of their bucket. A single oversized text gets its
    own shard, and null or empty texts count as zero bytes. Every row belongs to exactly one shard
    and no shard is empty, so empty input gives no shards. Input columns with the same names as the
    added columns are overwritten.
    """
    if shard_bytes < 1:
        raise ValueError("a shard needs room for at least one byte")
    key_hash = F.xxhash64(*map(quoted, key))
    address = F.shiftrightunsigned(key_hash, 64 - _HASH_BITS) + (1 << _HASH_BITS)
    size = F.coalesce(F.octet_length(quoted(column)), F.lit(0)).cast("bigint")
    sizes_df = materialize(
        documents.select(address.alias("address"), size.alias("size")), "sizes"
    )

    levels = _build_hash_directory(sizes_df, shard_bytes)
    entry_col = temp_column_name("entry")
    page_col = temp_column_name("page")
    bucketed_df = _join_directory_entries(documents, entry_col, address, levels)
    entry = F.col(entry_col)
    paged_df = bucketed_df.withColumn(page_col, F.lit(None).cast("string"))
    if not all(level_df.filter("entry.overflows").isEmpty() for _, level_df in levels):
        overflow_df = _assign_overflow_pages(
            bucketed_df.filter(entry["overflows"]), page_col, entry, shard_bytes
        )
        paged_df = paged_df.filter(~entry["overflows"]).union(overflow_df)

    fields = F.struct(
        F.concat_ws("-", F.format_string("b%x", entry["bucket"]), page_col).alias(
            "shard"
        ),
        entry["bucket"].alias("bucket"),
        (F.length(F.bin(entry["bucket"])) - 1).alias("depth"),
        size.alias("n_bytes"),
    )
    return with_struct_fields(paged_df, fields).drop(entry_col, page_col)


def write_shards(
    documents: DataFrame,
    path: str,
    shard_bytes: int = SHARD_BYTES,
    key: Sequence[str] = ("doc_id",),
    column: str = "text",
) -> DataFrame:
    """Write a new table partitioned by shard, with one Parquet file each, and read it back."""
    assigned_df = assign_shards(documents, shard_bytes, key, column)
    sorted_df = assigned_df.repartition("shard").sortWithinPartitions(
        "shard", *map(quoted, key)
    )
    return write_table(sorted_df, path, split_by=["shard"])


def build_shard_manifest(assigned_df: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``depth``, ``n_rows`` and ``n_bytes`` of each ``shard``."""
    shards = assigned_df.groupBy("shard", "bucket", "depth")
    return shards.agg(*alias_columns(n_rows="count(*)", n_bytes="sum(n_bytes)"))


def _build_hash_directory(
    sizes_df: DataFrame, max_bytes: int
) -> list[tuple[int, DataFrame]]:
    """Build per-depth lookup tables that map a ``slot`` (hash prefix) to its bucket's ``entry``.

    A slot that needs further splitting has a null entry and is resolved in the next, deeper table.
    This prevents a few deep buckets from doubling the size of the whole directory.
    """
    levels, depth = [], 0
    largest_size = sizes_df.agg(F.sum("size")).first()[0] or 0
    while largest_size is not None:
        depth = min(
            depth + (largest_size // max_bytes).bit_length() + _SPARE_BITS, _HASH_BITS
        )
        slotted_df = sizes_df.withColumn("slot", _hash_prefix(F.col("address"), depth))
        level_bits = depth - (levels[-1][0] if levels else 0)
        level_df = materialize(
            _split_buckets(slotted_df, level_bits, max_bytes), "directory"
        )
        levels.append((depth, level_df))
        oversized_df = level_df.filter("entry IS NULL")
        largest_size = oversized_df.agg(F.max("size")).first()[0]
        if largest_size is not None:
            remaining_df = SkewAwareLookup(oversized_df.select("slot"), ["slot"]).join(
                slotted_df, "left_semi"
            )
            sizes_df = materialize(remaining_df.drop("slot"), "sizes")
    return levels


def _split_buckets(slotted_df: DataFrame, level_bits: int, max_bytes: int) -> DataFrame:
    """Find each slot's shortest prefix that needs no split, if there is one.

    Candidate prefixes are formed by dropping up to ``level_bits`` trailing bits from the slot.
    """
    slot_stats_df = slotted_df.groupBy("slot").agg(
        *alias_columns(
            size="sum(size)",
            longest="max(size)",
            rows="count(*)",
            lowest="min(address)",
            highest="max(address)",
        )
    )
    prefixes_expr = f"explode(transform(sequence(0, {level_bits}), n -> shiftright(slot, n))) AS bucket"
    prefixes_df = slot_stats_df.selectExpr("*", prefixes_expr)
    buckets_df = prefixes_df.groupBy("bucket").agg(
        *alias_columns(
            is_final=f"sum(size) <= {max_bytes} OR min(lowest) = max(highest)",
            overflows=f"sum(size) > {max_bytes} AND sum(rows) > 1",
            longest="max(longest)",
        )
    )
    candidates_df = prefixes_df.select("slot", "size", "bucket").join(
        buckets_df, "bucket"
    )
    entry_expr = "min(IF(is_final, struct(bucket, overflows, longest), NULL))"
    return candidates_df.groupBy("slot", "size").agg(*alias_columns(entry=entry_expr))


def _join_directory_entries(
    df: DataFrame, output_col: str, address: Column, levels: list[tuple[int, DataFrame]]
) -> DataFrame:
    """Add ``output_col`` with the first non-null entry for ``address`` across directory levels."""
    slot_col = temp_column_name("slot")
    entry_cols = [temp_column_name("entry") for _ in levels]
    for (depth, level_df), entry_col in zip(levels, entry_cols, strict=True):
        lookup = SkewAwareLookup(
            level_df.select("slot", "entry").toDF(slot_col, entry_col), [slot_col]
        )
        df = lookup.join(df.withColumn(slot_col, _hash_prefix(address, depth))).drop(
            slot_col
        )
    return df.withColumn(output_col, F.coalesce(*entry_cols)).drop(*entry_cols)


def _hash_prefix(address: Column, depth: int) -> Column:
    return F.shiftright(address, _HASH_BITS - depth)


def _assign_overflow_pages(
    df: DataFrame, page_col: str, entry: Column, max_bytes: int
) -> DataFrame:
    """Assign overflow pages per input partition, so a hot key is not shuffled to a single task.

    The result is materialized because recomputing it could number tied rows differently.
    """
    tagged_df = df.withColumn(page_col, F.spark_partition_id())
    row_index = (
        F.row_number().over(
            Window.partitionBy(entry["bucket"], page_col).orderBy(page_col)
        )
        - 1
    )
    rows_per_page = F.greatest(F.floor(max_bytes / entry["longest"]), F.lit(1))
    paged_df = tagged_df.withColumn(
        page_col, F.concat_ws("-", page_col, F.floor(row_index / rows_per_page))
    )
    return materialize(paged_df, "overflow")
