"""K-means clustering of symbols by liquidity."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.operators.bars import get_traded_bars
from tickengine.sources.scratch import materialize
from tickengine.sources.tables import read_table

_FEATURE_COLUMNS = ("bars_per_day", "mean_size", "mean_price")

# A log feature whose standard deviation is at most this is constant, up to rounding error.
_CONSTANT_FEATURE_TOLERANCE = 1e-12
# Accept a fit with no empty clusters and at most this share of the variance unexplained.
_MAX_UNEXPLAINED_VARIANCE_RATIO = 0.7
_MAX_ATTEMPTS = 5


def cluster_symbols(spark: SparkSession, data_dir: str, classes: int = 4) -> DataFrame:
    """Cluster symbols into liquidity classes by trading frequency, volume and price."""
    return cluster_by_liquidity(
        get_traded_bars(read_table(spark, data_dir, "stored_bars")), classes
    )


def cluster_by_liquidity(bars: DataFrame, classes: int) -> DataFrame:
    """Return each symbol's three liquidity features and its assigned ``cluster``.

    K-means runs on the standardised log features. Cluster 0 has the lowest trading frequency.
    """
    feature_exprs = alias_columns(
        bars_per_day="count(*) / count(DISTINCT trade_date)",
        mean_size="avg(size_per_sec)",
        mean_price="avg(price)",
    )
    symbol_features = materialize(bars.groupBy("symbol").agg(*feature_exprs), "symbols")
    symbol_count, *moments = symbol_features.selectExpr(
        "count(*)",
        *(
            f"array(avg(ln({feature})), stddev_pop(ln({feature})))"
            for feature in _FEATURE_COLUMNS
        ),
    ).first()
    scaled_exprs = [
        f"(ln({feature}) - {mean}D) / {stddev}D"
        for feature, (mean, stddev) in zip(_FEATURE_COLUMNS, moments, strict=True)
        if symbol_count and stddev > _CONSTANT_FEATURE_TOLERANCE
    ]
    if not scaled_exprs:
        return with_columns(symbol_features, cluster="0")

    feature_vectors = symbol_features.withColumn(
        "features", array_to_vector(F.array(*map(F.expr, scaled_exprs)))
    )
    model = _fit_best_kmeans(
        feature_vectors, classes, total_variance=symbol_count * len(scaled_exprs)
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    centroid_ranks = ", ".join(
        str(sorted(centroids).index(centroid)) for centroid in centroids
    )
    return model.transform(feature_vectors).selectExpr(
        "symbol", *_FEATURE_COLUMNS, f"array({centroid_ranks})[prediction] AS cluster"
    )


def _fit_best_kmeans(
    feature_vectors: DataFrame, classes: int, total_variance: float
) -> KMeansModel:
    """Return the best K-means fit, retrying with new seeds to avoid a poor local optimum."""
    candidates = []
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(k=classes, seed=seed, maxIter=200, tol=1e-3).fit(feature_vectors)
        empty_clusters = classes - sum(size > 0 for size in model.summary.clusterSizes)
        cost = model.summary.trainingCost
        candidates.append((empty_clusters, cost, seed, model))
        if (
            not empty_clusters
            and cost <= _MAX_UNEXPLAINED_VARIANCE_RATIO * total_variance
        ):
            break
    return min(candidates)[-1]
