"""Short-term returns and an exact all-pairs search for strongly correlated symbols.

The search considers every pair of symbols without materializing pairs as rows. Symbols are
partitioned into blocks by trading time, and only blocks with enough common time slots are compared.
One task correlates a pair of blocks (a tile) by accumulating matrix products over their common
slots. It emits one row per linked symbol, even if every pair is linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from math import ceil, isqrt
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import period_start
from tickengine.functions.prices import EPSILON
from tickengine.operators.day_blocks import (
    IS_IN_OWN_BLOCK,
    explode_to_day_blocks,
    range_window_sql,
)
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.running import RunningAggregate, with_running_aggregates
from tickengine.session import shuffle_partitions
from tickengine.sources.scratch import materialize

# A variance this small relative to the mean square is dominated by floating-point cancellation.
_VARIANCE_REL_TOLERANCE = 1e-13


@dataclass(frozen=True)
class CorrelationThresholds:
    """Minimum common slot count and return correlation required to link two symbols."""

    min_slots: int = 30
    min_correlation: float = 0.5


def compute_log_returns(bars: DataFrame, seconds: int = 5) -> DataFrame:
    """Compute ``log_return`` per symbol and ``slot`` where the previous slot also has a trade."""
    slot_prices = bars.groupBy(
        "symbol", *alias_columns(slot=period_start("start_time", seconds))
    ).agg(*alias_columns(price="max_by(price, start_time)"))
    return_expr = f"ln(price / first(price) {range_window_sql(-seconds, -seconds)})"
    returns = with_columns(
        explode_to_day_blocks(slot_prices, look_back=seconds, time="slot"),
        log_return=return_expr,
    )
    return returns.filter(f"{IS_IN_OWN_BLOCK} AND log_return IS NOT NULL").select(
        "symbol", "slot", "log_return"
    )


def find_correlated_symbols(
    returns: DataFrame, rule: CorrelationThresholds, block_size: int = 1024
) -> DataFrame:
    """Return ``symbol``, ``links``, ``node`` and ``reaches`` rows for correlated symbols.

    A symbol's ``links`` sum to its degree in the correlation graph, and ``node`` is its numeric ID.
    The edges from ``node`` to ``reaches`` form the same connected components as that graph.
    """
    spark = returns.sparkSession
    stats_aggs = alias_columns(
        slots="count(*)", centre="avg(log_return)", first="min(slot)", last="max(slot)"
    )
    symbol_stats = returns.groupBy("symbol").agg(*stats_aggs)
    eligible = materialize(
        symbol_stats.filter(f"slots >= {rule.min_slots}"), "eligible"
    )
    num_symbols = eligible.count()
    # Use enough blocks for the matrices to fit in memory and for block pairs to occupy every core.
    blocks = max(
        ceil(num_symbols / block_size), isqrt(2 * spark.sparkContext.defaultParallelism)
    )
    ranked = with_running_aggregates(
        eligible,
        [],
        ["first", "last", "symbol"],
        {"rank": RunningAggregate("sum", "1")},
    )
    with_block = with_columns(
        ranked, block=f"(rank - 1) * {blocks} DIV {max(num_symbols, 1)}"
    )
    symbol_index = materialize(
        with_columns(
            with_block,
            seat="row_number() OVER (PARTITION BY block ORDER BY symbol) - 1",
        ),
        "seats",
    )
    vectors = (
        SkewAwareLookup(symbol_index, ["symbol"])
        .join(returns, "inner")
        .groupBy("block", "slot")
        .agg(
            *alias_columns(
                vector="collect_list(struct(seat, log_return - centre AS value))"
            )
        )
    )
    correlated_nodes = _build_tiles(
        materialize(vectors, "vectors"), blocks, rule.min_slots
    ).mapInArrow(
        partial(_correlate_tiles, rule=rule, blocks=blocks),
        "node bigint, links bigint, reaches bigint",
    )
    return correlated_nodes.join(
        symbol_index.selectExpr("symbol", f"seat * {blocks}L + block AS node"), "node"
    )


def _build_tiles(vectors: DataFrame, blocks: int, min_slots: int) -> DataFrame:
    """Return both blocks' vectors for each ``tile`` (block pair) and common slot."""
    word = "shiftright(unix_seconds(slot), 6)"
    bit = "shiftleft(1L, int(unix_seconds(slot) & 63))"
    indexed_vectors = with_columns(vectors, word=word, bit=bit)
    block_pairs = _find_common_slots(indexed_vectors, min_slots)
    paired = indexed_vectors.join(block_pairs, ["block", "word"]).filter(
        "common & bit <> 0"
    )
    return (
        with_columns(
            paired, tile=f"least(block, partner) * {blocks} + greatest(block, partner)"
        )
        .repartition(shuffle_partitions(vectors.sparkSession), "tile")
        .groupBy("tile", "slot")
        .agg(
            *alias_columns(
                low="first(IF(block <= partner, vector, NULL), true)",
                high="first(IF(block >= partner, vector, NULL), true)",
            )
        )
        .sortWithinPartitions("tile")
    )


def _find_common_slots(indexed_vectors: DataFrame, min_slots: int) -> DataFrame:
    """Return ``common`` slot bitmaps for block pairs that share at least ``min_slots`` slots."""
    bitmaps = indexed_vectors.groupBy("block", "word").agg(
        *alias_columns(bits="bit_or(bit)")
    )
    partner_bitmaps = bitmaps.selectExpr(
        "block AS partner", "word", "bits AS their_bits"
    )
    overlaps = with_columns(
        bitmaps.join(partner_bitmaps, "word"), common="bits & their_bits"
    )
    totals = with_columns(
        overlaps, total="sum(bit_count(common)) OVER (PARTITION BY block, partner)"
    )
    return totals.filter(f"total >= {min_slots}").select(
        "block", "word", "partner", "common"
    )


def _correlate_tiles(
    batches: Iterator[pa.RecordBatch], rule: CorrelationThresholds, blocks: int
) -> Iterator[pa.RecordBatch]:
    for tile, tile_batches in groupby(_split_by_tile(batches), key=itemgetter(0)):
        sums = np.zeros((6, 0, 0))
        for _, batch in tile_batches:
            sums = _accumulate_pair_sums(sums, batch)
        low_block, high_block = divmod(tile, blocks)
        adjacency = _is_correlated(sums, rule)
        low, high = np.nonzero(
            np.triu(adjacency, 1) if low_block == high_block else adjacency
        )
        if len(low):
            yield _summarise_edges(low * blocks + low_block, high * blocks + high_block)


def _split_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tiles, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
        for tile, (start, end) in zip(
            tiles, pairwise([*starts, len(batch)]), strict=True
        ):
            yield int(tile), batch.slice(start, end - start)


def _to_dense_matrices(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct symbol indices and slot-by-symbol presence and value matrices."""
    entries = vectors.flatten()
    slot = np.repeat(np.arange(len(vectors)), vectors.value_lengths().to_numpy())
    symbol_indices, column = np.unique(
        entries.field("seat").to_numpy(), return_inverse=True
    )
    present, values = np.zeros((2, len(vectors), len(symbol_indices)))
    present[slot, column] = 1
    values[slot, column] = entries.field("value").to_numpy()
    return symbol_indices, present, values


def _accumulate_pair_sums(sums: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Accumulate the count and the sums of x, y, xx, yy and xy over each pair's common slots."""
    rows, has_x, x = _to_dense_matrices(batch["low"])
    columns, has_y, y = _to_dense_matrices(batch["high"])
    padding = np.maximum([0, rows[-1] + 1, columns[-1] + 1] - np.array(sums.shape), 0)
    if padding.any():
        sums = np.pad(sums, [(0, width) for width in padding])
    factors = [
        (has_x, has_y),
        (x, has_y),
        (has_x, y),
        (x * x, has_y),
        (has_x, y * y),
        (x, y),
    ]
    sums[:, rows[:, None], columns] += np.stack(
        [left.T @ right for left, right in factors]
    )
    return sums


def _is_correlated(sums: np.ndarray, rule: CorrelationThresholds) -> np.ndarray:
    x, y, xx, yy, xy = sums[1:] / np.maximum(sums[0], 1)
    var_x, var_y = xx - x * x, yy - y * y
    return (
        (sums[0] >= rule.min_slots)
        & (var_x > np.maximum(EPSILON**2, _VARIANCE_REL_TOLERANCE * xx))
        & (var_y > np.maximum(EPSILON**2, _VARIANCE_REL_TOLERANCE * yy))
        & (xy - x * y >= rule.min_correlation * np.sqrt(np.abs(var_x * var_y)))
    )


def _summarise_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return each node's degree and the smallest node in its connected component."""
    nodes, endpoints, degrees = np.unique(
        np.r_[src, dst], return_inverse=True, return_counts=True
    )
    neighbours = np.roll(endpoints, len(src))
    labels = np.arange(len(nodes))
    while (labels[endpoints] != labels[neighbours]).any():
        np.minimum.at(labels, endpoints, labels[neighbours])
        labels = labels[labels]
    return pa.record_batch({"node": nodes, "links": degrees, "reaches": nodes[labels]})
