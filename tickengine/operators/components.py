"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of steps
grows with the logarithm of the number of nodes, not with the graph diameter.
"""

from pyspark.sql import DataFrame

from tickengine.functions.columns import alias_columns
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize, replace_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``a`` and ``b``. Direction, duplicates and self-loops are ignored.
    """
    oriented_edges = edges.filter("a <> b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    current_edges = materialize(oriented_edges.distinct(), "components")
    while not _is_star_forest(current_edges):
        current_edges = replace_materialized(
            current_edges, _small_star(_large_star(current_edges)), "components"
        )
    return current_edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    degrees = endpoints.groupBy("member").agg(
        *alias_columns(points="bool_or(points)", degree="count(*)")
    )
    return degrees.filter("points AND degree > 1").isEmpty()


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*alias_columns(lowest="min(root)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour. Roots skew the join."""
    min_neighbours = SkewAwareLookup(
        _get_min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return (
        min_neighbours.join(edges)
        .selectExpr("node", "coalesce(lowest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges), "node")
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()
