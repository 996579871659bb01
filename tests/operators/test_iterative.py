"""Test iterative and matrix operators against brute-force references."""

from itertools import combinations
from random import Random

import numpy as np

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import at, create_df
from tickengine.operators.clipping import compute_sigma_clip_bounds
from tickengine.operators.components import connected_components
from tickengine.operators.correlation import (
    CorrelationThresholds,
    find_correlated_symbols,
)
from tickengine.session import temporary_conf


def compute_reference_components(edges: list[tuple]) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((50, leaf) for leaf in range(30)),
        (70, 70),
    ]
    expected = [
        (node, root)
        for node, root in compute_reference_components(edges).items()
        if node != root
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a bigint, b bigint", edges * 2)),
        expected,
    )


def test_sigma_clipping_iterates_until_no_outliers_remain(spark):
    price_levels = [
        *[("layered", 99.0, 40), ("layered", 101.0, 40)],
        *[("layered", 150.0, 1), ("layered", 1e4, 1), ("layered", 1e7, 1)],
        ("flat", 0.1, 30),
        *[("few", 1.0, 5), ("few", 2.0, 5), ("few", 1e6, 1)],
    ]
    df = create_df(spark, "name string, price double, trade_count bigint", price_levels)
    assert_rows_equal(
        compute_sigma_clip_bounds(df, ["name"], 4.0),
        [("layered", 99.0, 101.0, 3), ("flat", 0.1, 0.1, 0), ("few", 1.0, 1e6, 0)],
    )


def test_blockwise_correlation_matches_all_pairs_reference(spark):
    rng = np.random.default_rng(4)
    factors = rng.normal(size=(4, 60))
    series = np.array([factors[i % 4] + rng.normal(size=60) for i in range(40)]) / 1000
    series[0] = 0.001
    series[rng.random(series.shape) < 0.25] = np.nan
    expected_edges = []
    for i, j in combinations(range(40), 2):
        overlap = series[[i, j]][:, ~np.isnan(series[i] + series[j])]
        if overlap.shape[1] >= 30 and overlap.std(axis=1).min() > 1e-9:
            expected_edges += [(f"S{i}", f"S{j}")] * int(
                np.corrcoef(overlap)[0, 1] >= 0.5
            )

    rows = [
        (f"S{s}", at(5 * t), value)
        for (s, t), value in np.ndenumerate(series)
        if not np.isnan(value)
    ]
    returns_df = create_df(
        spark, "symbol string, slot timestamp, log_return double", rows
    )
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        correlated_df = find_correlated_symbols(
            returns_df, CorrelationThresholds(), block_size=7
        )
        actual = collect_rows(correlated_df, "symbol", "node", "links", "reaches")

    symbol_by_node = {node: symbol for symbol, node, _, _ in actual}
    endpoints = sorted(symbol for symbol, _, degree, _ in actual for _ in range(degree))
    assert len(expected_edges) > 20
    assert endpoints == sorted(symbol for edge in expected_edges for symbol in edge)
    reachable_pairs = [
        (symbol, symbol_by_node[reachable_node])
        for symbol, _, _, reachable_node in actual
    ]
    assert compute_reference_components(
        reachable_pairs
    ) == compute_reference_components(expected_edges)
