"""Skew-tolerant running aggregates.

A plain window function sorts each group in one task, which fails once a single symbol holds a
large share of the rows. This module range-partitions the rows into roughly equal blocks using
sampled boundaries. Each block is aggregated independently, then merged with the aggregates of the
group's other blocks. Sampling only balances the load: any boundaries give the same exact result.
"""

from collections.abc import Mapping, Sequence
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.session import shuffle_partitions

SAMPLE_EVERY_CONF = "spark.tickengine.running.sampleEvery"
_DEFAULT_SAMPLE_EVERY = 64
_SAMPLES_PER_BLOCK = 8
_BLOCKS_PER_PARTITION = 4
_MAX_BLOCKS = 32_768
_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# SQL to merge a block's local aggregate with that of the other blocks; either may be null.
_MERGE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


class WindowFrame(Enum):
    """The rows of a group that an aggregate covers, relative to the current row."""

    BEFORE = "the earlier rows"
    SO_FAR = "the earlier rows and the row itself"
    FROM_HERE = "the row itself and the later rows"
    WHOLE = "all rows"


class RunningAggregate(NamedTuple):
    """The ``sum``, ``min`` or ``max`` of an expression over a window frame, ignoring nulls."""

    function: str
    value: str
    reach: WindowFrame = WindowFrame.SO_FAR


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the aggregates in ``totals``, partitioned by ``keys`` and sorted by ``order`` ascending.

    Keys must not be null, and ``order`` must be unique within a group. ``rows`` is evaluated more
    than once, so materialize it if it is expensive. ``sample_from`` can be a cheaper DataFrame with
    a similar distribution of keys and order values, such as ``rows`` before deduplication.
    """
    boundaries = _RangeBoundaries(
        rows if sample_from is None else sample_from, keys, order
    )
    with_blocks = boundaries.number_blocks(rows)
    block_key = [*keys, "block"]

    local_exprs = {}
    block_exprs = {}
    carry_exprs = {}
    merged_exprs = {}
    for name, (function, value, frame) in totals.items():
        local_exprs[name] = (
            f"{function}({value}) {_window_sql(block_key, order, frame, frame != WindowFrame.BEFORE)}"
        )
        block_exprs[name] = f"{function}({value})"
        carry_exprs[f"carried_{name}"] = (
            f"{function}({name}) {_window_sql(keys, ['block'], frame, False)}"
        )
        merge_template = (
            "coalesce({1}, {0})"
            if frame == WindowFrame.WHOLE
            else _MERGE_TEMPLATES[function]
        )
        merged_exprs[name] = merge_template.format(name, f"carried_{name}")

    # Only groups with a boundary span multiple blocks, so this has at most two rows per boundary.
    block_carries = (
        with_blocks.filter(boundaries.is_cut_group)
        .groupBy(*block_key)
        .agg(*alias_columns(**block_exprs))
        .select(*block_key, *alias_columns(**carry_exprs))
    )
    joined = with_columns(with_blocks, **local_exprs).join(
        F.broadcast(block_carries), block_key, "left"
    )
    return joined.select(*rows.columns, *alias_columns(**merged_exprs))


class _RangeBoundaries:
    """Up to ``_MAX_BLOCKS`` sampled sort keys that range-partition rows into blocks.

    They are embedded in the plan as literals, so block assignment is stable across task retries.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._position = f"struct({', '.join([*keys, *order])})"
        sort_keys = rows.selectExpr(f"{self._position} AS position")
        self._type = ArrayType(sort_keys.schema["position"].dataType)
        sorted_samples = "sort_array(collect_list(position))"
        evenly_spaced = (
            f"filter({sorted_samples}, (drawn, i) -> i % {_SAMPLES_PER_BLOCK} = 1)"
        )
        boundaries = (
            _sample_sort_keys(sort_keys)
            .selectExpr(f"{evenly_spaced} AS cuts")
            .selectExpr("explode(cuts) AS cut")
            .select(
                F.to_json("cut", _LOSSLESS_JSON_OPTIONS),
                F.expr(_group_hash_expr(keys, "cut.")),
            )
            .collect()
        )
        self._as_json = [boundary_json for boundary_json, _ in boundaries]
        group_hashes = ", ".join(
            map(str, sorted({group_hash for _, group_hash in boundaries}))
        )
        self.is_cut_group = (
            f"{_group_hash_expr(keys)} IN ({group_hashes})" if boundaries else "false"
        )

    def number_blocks(self, rows: DataFrame) -> DataFrame:
        """Add ``block``: the number of boundaries at or before a row, or 0 if its group has none.

        Uses a binary search with one projection per level, which keeps it in generated code.
        """
        df = with_columns(
            rows, position=f"IF({self.is_cut_group}, {self._position}, NULL)", block="0"
        )
        for height in reversed(range(len(self._as_json).bit_length())):
            level_json = ",".join(self._as_json[2**height - 1 :: 2 ** (height + 1)])
            boundary = F.get(
                F.from_json(
                    F.lit(f"[{level_json}]"), self._type, _LOSSLESS_JSON_OPTIONS
                ),
                "block",
            )
            is_at_or_after = F.when(boundary <= F.col("position"), 1).otherwise(0)
            df = df.withColumn("block", F.expr("2 * block") + is_at_or_after)
        return df.drop("position")


def _sample_sort_keys(sort_keys: DataFrame) -> DataFrame:
    """Sample a few ``sort_keys`` per block, roughly uniformly, without counting the rows."""
    spark = sort_keys.sparkSession
    sample_every = int(spark.conf.get(SAMPLE_EVERY_CONF, str(_DEFAULT_SAMPLE_EVERY)))
    num_blocks = min(_BLOCKS_PER_PARTITION * shuffle_partitions(spark), _MAX_BLOCKS)
    return (
        sort_keys.filter(f"pmod(hash(position), {sample_every}) = 0")
        .groupBy(
            *alias_columns(
                draw=f"pmod(xxhash64(position), {num_blocks * _SAMPLES_PER_BLOCK})"
            )
        )
        .agg(*alias_columns(position="min_by(position, xxhash64(position))"))
    )


def _group_hash_expr(keys: Sequence[str], prefix: str = "") -> str:
    return f"xxhash64({', '.join(prefix + key for key in keys)})" if keys else "0"


def _window_sql(
    keys: Sequence[str],
    order: Sequence[str],
    frame: WindowFrame,
    include_current_row: bool,
) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    if frame == WindowFrame.WHOLE:
        return f"OVER ({partition})"
    # Spark rescans an UNBOUNDED FOLLOWING frame for every row, so sort descending instead.
    direction = " DESC" if frame == WindowFrame.FROM_HERE else ""
    ordering = ", ".join(column + direction for column in order)
    frame_end = "CURRENT ROW" if include_current_row else "1 PRECEDING"
    return f"OVER ({partition} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"
