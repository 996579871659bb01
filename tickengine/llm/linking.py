"""Connected components of matching documents within groups, without enumerating all pairs.

A group that fits in one block is processed by a single task. A larger group is hash-partitioned
into blocks, and a sample of its members is replicated to every block, so that large clusters of
near duplicates are merged in linear time. Only the outliers, members still outside the group's
largest component, are then compared with the other blocks. No link is missed, and no task ever
holds more than two blocks. For groups with so many outliers that this would take quadratic time,
the caller can supply an exact fallback.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.llm.batches import map_groups
from tickengine.operators.components import connected_components
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize

# Takes a member's index and candidate indices, and returns a mask of the linked candidates.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

# Replicated members grow each block by about 1/N, where N is this value.
_REPLICATION_SAMPLE_EVERY = 16
# Up to this many outlier blocks can be compared with the rest of their group in linear time.
_FEW_STRAY_BLOCKS = 8
_EDGES_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def find_linked_components(
    members: DataFrame,
    test_for: Callable[[pa.Array], LinkPredicate],
    block_bytes: int,
    settle_crowd: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Map each non-root document (``node``) to the smallest id in its component (``root``).

    ``members`` has ``group``, ``doc_id`` and ``payload``; a document may be in many groups.
    ``test_for`` builds a link predicate from an array of payloads. The ``settle_crowd`` fallback
    takes the ``doc_id`` of all members of groups with many outliers, and returns their components.
    """
    members = materialize(members, "members")
    size_expr = "octet_length(payload)"
    group_sizes = members.groupBy("group").agg(
        *alias_columns(blocks=f"ceil(sum({size_expr}) / {block_bytes})")
    )
    large_groups = SkewAwareLookup(
        materialize(group_sizes.filter("blocks > 1"), "large-groups"), ["group"]
    )
    components = connected_components(
        _find_edges(_assign_tiles(large_groups.join(members)), test_for)
    )
    if large_groups.is_empty:
        return components

    flagged_members = _flag_outside_largest_component(
        large_groups.join(members, "left_semi"), components
    )
    block_counts = flagged_members.groupBy("group").agg(
        *alias_columns(
            stray_blocks=f"ceil(sum(IF(strays, {size_expr}, 0)) / {block_bytes})",
            core_blocks=f"ceil(sum(IF(strays, 0, {size_expr})) / {block_bytes})",
        )
    )
    unresolved_groups = materialize(
        block_counts.filter("stray_blocks > 0"), "unsettled"
    )
    if unresolved_groups.isEmpty():
        return components

    def get_members(groups: DataFrame) -> DataFrame:
        return SkewAwareLookup(groups, ["group"]).join(flagged_members, "inner")

    needs_fallback = f"stray_blocks > {_FEW_STRAY_BLOCKS}" if settle_crowd else "false"
    edges = _find_edges(
        _block_pairs(get_members(unresolved_groups.filter(f"NOT {needs_fallback}"))),
        test_for,
    )
    if not (fallback_groups := unresolved_groups.filter(needs_fallback)).isEmpty():
        edges = edges.union(
            settle_crowd(get_members(fallback_groups).select("doc_id").distinct())
        )
    return connected_components(edges.union(components))


def find_component_roots(size: int, is_linked: LinkPredicate) -> np.ndarray:
    """Return the smallest index in each member's component. Visited members are not retested."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            link_mask = is_linked(frontier.pop(), unvisited)
            neighbours = unvisited[link_mask]
            unvisited = unvisited[~link_mask]
            roots[neighbours] = root
            frontier.extend(neighbours)
    return roots


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one ``tile`` of its group, and replicate a sample to every tile."""
    is_replicated = (
        f"pmod(xxhash64(group, doc_id), blocks * {_REPLICATION_SAMPLE_EVERY}) = 0"
    )
    primary_tile = "coalesce(pmod(xxhash64(doc_id), blocks), 0)"
    tiles = f"IF({is_replicated}, sequence(0, blocks - 1), array({primary_tile}))"
    return members.selectExpr("*", f"explode({tiles}) AS tile")


def _flag_outside_largest_component(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Add a ``strays`` flag, true for members outside their group's largest component."""
    root_lookup = SkewAwareLookup(
        components.withColumnRenamed("node", "doc_id"), ["doc_id"]
    )
    with_roots = materialize(
        with_columns(root_lookup.join(members), root="coalesce(root, doc_id)"),
        "crowded",
    )
    component_sizes = with_roots.groupBy("group", "root").count()
    largest_components = component_sizes.groupBy("group").agg(
        *alias_columns(core="max(struct(count, root)).root")
    )
    joined = SkewAwareLookup(materialize(largest_components, "cores"), ["group"]).join(
        with_roots
    )
    return with_columns(joined, strays="root <> core")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Assign a ``tile`` to each pair of an outlier block and a later block.

    The blocks of the largest component are numbered last.
    """
    block_expr = """IF(strays, pmod(xxhash64(doc_id), stray_blocks),
                  stray_blocks + pmod(xxhash64(doc_id), core_blocks))"""
    with_blocks = with_columns(
        members, block=block_expr, blocks="stray_blocks + core_blocks"
    )
    partner_expr = (
        "explode(sequence(0, IF(strays, blocks, stray_blocks) - 1)) AS partner"
    )
    paired = with_blocks.selectExpr("*", partner_expr).filter("partner <> block")
    return with_columns(
        paired, tile="least(block, partner) * blocks + greatest(block, partner)"
    )


def _find_edges(
    tiles: DataFrame, test_for: Callable[[pa.Array], LinkPredicate]
) -> DataFrame:
    partitioned = tiles.select("group", "tile", "doc_id", "payload").repartition(
        "group", "tile"
    )
    find_tile_edges = partial(_spanning_edges, test_for=test_for)
    return map_groups(
        partitioned, ["group", "tile"], _EDGES_SCHEMA, find_tile_edges, order=["doc_id"]
    )


def _spanning_edges(
    rows: pa.RecordBatch,
    bounds: list[int],
    test_for: Callable[[pa.Array], LinkPredicate],
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per row, to the smallest ``doc_id`` reachable within its tile."""
    doc_ids = rows["doc_id"].to_numpy()
    payloads = rows["payload"]
    roots = np.empty(len(rows), np.int64)
    for start, end in pairwise(bounds):
        roots[start:end] = start + find_component_roots(
            end - start, test_for(payloads[start:end])
        )
    has_edge = doc_ids[roots] != doc_ids
    yield pa.record_batch(
        [doc_ids[has_edge], doc_ids[roots[has_edge]]], schema=_EDGES_SCHEMA
    )
