"""Correlations, market betas and comovement groups based on five-second returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.prices import EPSILON, zero_below
from tickengine.operators.bars import get_traded_bars
from tickengine.operators.components import connected_components
from tickengine.operators.correlation import (
    CorrelationThresholds,
    find_correlated_symbols,
    compute_log_returns,
)
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.sources.scratch import materialize
from tickengine.sources.tables import read_table

# Limits the correlation matrix to at most 190 symbol pairs.
MAX_MATRIX_SYMBOLS = 20


def return_correlations(
    spark: SparkSession, data_dir: str, min_slots: int = 10
) -> DataFrame:
    """Report pairwise return correlations for the 20 most traded symbols."""
    return compute_correlation_matrix(
        get_traded_bars(read_table(spark, data_dir, "stored_bars")), min_slots
    )


def compute_correlation_matrix(bars: DataFrame, min_slots: int) -> DataFrame:
    """Compute the Pearson correlation of returns for each pair of the most traded symbols.

    Pairs with fewer than ``min_slots`` slots in common are excluded.
    """
    volumes = bars.groupBy("symbol").agg(*alias_columns(lots="sum(size_per_sec)"))
    top_symbols = volumes.orderBy(F.desc("lots"), "symbol").limit(MAX_MATRIX_SYMBOLS)
    slot_returns = (
        compute_log_returns(bars.join(F.broadcast(top_symbols), "symbol", "left_semi"))
        .groupBy("slot")
        .agg(
            *alias_columns(moves="sort_array(collect_list(struct(symbol, log_return)))")
        )
    )
    moments = (
        slot_returns.selectExpr("moves", "posexplode(moves) AS (position, a)")
        .selectExpr(
            "a", f"explode(slice(moves, position + 2, {MAX_MATRIX_SYMBOLS})) AS b"
        )
        .groupBy(*alias_columns(symbol_a="a.symbol", symbol_b="b.symbol"))
        .agg(
            *alias_columns(
                slot_count="count(*)",
                covariance="covar_pop(a.log_return, b.log_return)",
                spread_a="stddev_pop(a.log_return)",
                spread_b="stddev_pop(b.log_return)",
            )
        )
    )
    correlation_expr = zero_below("covariance / (spread_a * spread_b)", EPSILON)
    return moments.filter(f"slot_count >= {min_slots}").selectExpr(
        "symbol_a",
        "symbol_b",
        "slot_count",
        f"IF(least(spread_a, spread_b) < {EPSILON}, NULL, {correlation_expr}) AS correlation",
    )


def market_beta(spark: SparkSession, data_dir: str, min_slots: int = 10) -> DataFrame:
    """Report each symbol's beta against the rest of the market."""
    return compute_betas(_materialize_returns(spark, data_dir), min_slots)


def compute_betas(returns: DataFrame, min_slots: int) -> DataFrame:
    """Compute each symbol's beta by regressing its returns on the mean return of all others."""
    slot_totals = returns.groupBy("slot").agg(
        *alias_columns(total="sum(log_return)", symbols="count(*)")
    )
    returns_with_totals = SkewAwareLookup(
        slot_totals.filter("symbols > 1"), ["slot"]
    ).join(returns, "inner")
    moments = (
        with_columns(returns_with_totals, market="(total - log_return) / (symbols - 1)")
        .groupBy("symbol")
        .agg(
            *alias_columns(
                slot_count="count(*)",
                covariance="covar_pop(log_return, market)",
                variance="var_pop(market)",
            )
        )
    )
    beta_expr = zero_below("covariance / variance", EPSILON)
    return moments.filter(f"slot_count >= {min_slots}").selectExpr(
        "symbol",
        "slot_count",
        f"IF(sqrt(variance) < {EPSILON}, NULL, {beta_expr}) AS beta",
    )


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    min_slots: int = 30,
    min_correlation: float = 0.5,
) -> DataFrame:
    """Group symbols that are connected by strong correlations, directly or transitively."""
    return group_correlated_symbols(
        _materialize_returns(spark, data_dir),
        CorrelationThresholds(min_slots, min_correlation),
    )


def group_correlated_symbols(
    returns: DataFrame, rule: CorrelationThresholds
) -> DataFrame:
    """Return each symbol's connected component, component size and degree in the correlation graph.

    A component is identified by its minimum symbol. An isolated symbol forms its own component.
    """
    edges = materialize(find_correlated_symbols(returns, rule), "links")
    components = connected_components(edges.selectExpr("node AS a", "reaches AS b"))
    degrees = edges.groupBy("symbol", "node").agg(
        *alias_columns(link_count="sum(links)")
    )
    members = with_columns(
        degrees.join(components, "node", "left"), root="coalesce(root, node)"
    )
    groups = members.groupBy("root").agg(
        *alias_columns(group_symbol="min(symbol)", group_size="count(*)")
    )
    return (
        returns.select("symbol")
        .distinct()
        .join(SkewAwareLookup(groups, ["root"]).join(members), "symbol", "left")
        .selectExpr(
            "symbol",
            "coalesce(group_symbol, symbol) AS group_symbol",
            "coalesce(group_size, 1) AS group_size",
            "coalesce(link_count, 0) AS link_count",
        )
    )


def _materialize_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = get_traded_bars(read_table(spark, data_dir, "stored_bars"))
    return materialize(compute_log_returns(bars), "returns")
