"""Sigma clipping: iteratively drop prices far from their group's mean until no outliers remain."""

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.operators.lookup import cached_lookup
from tickengine.sources.scratch import create_scratch_folder, replace_materialized

# Prevents floating-point error from clipping a group of equal prices (standard deviation 0).
_CLIP_TOLERANCE = 0.000001


def compute_sigma_clip_bounds(
    price_levels: DataFrame, keys: Sequence[str], num_stddevs: float
) -> DataFrame:
    """Return each group's clipped ``low_price`` and ``high_price``, and ``rounds`` to converge.

    ``price_levels`` has one row per group and ``price``, weighted by ``trade_count``. The retained
    prices always form a contiguous range. Each iteration aggregates only the unconverged groups
    and appends those that converge to a single table.
    """
    if num_stddevs < 1:
        raise ValueError(
            "with less than one deviation, every price of a group could be dropped"
        )
    price_levels = price_levels.select(*keys, "price", "trade_count")
    converged_path = create_scratch_folder(price_levels.sparkSession, "clipped")
    mean_agg = alias_columns(mean="sum(trade_count * price) / sum(trade_count)")
    stddev = "sqrt(sum(trade_count * distance * distance) / sum(trade_count))"
    band_aggs = alias_columns(
        band=f"{num_stddevs} * {stddev} + {_CLIP_TOLERANCE}",
        farthest="max(distance)",
        low_price="min(price)",
        high_price="max(price)",
    )
    for iteration in count():
        with cached_lookup(
            price_levels.groupBy(*keys).agg(*mean_agg), keys
        ) as mean_lookup:
            with_distance = with_columns(
                mean_lookup.join(price_levels), distance="abs(price - mean)"
            )
            bands = with_distance.groupBy(*keys).agg(*band_aggs)
            with cached_lookup(bands, keys) as band_lookup:
                converged = with_columns(
                    bands.filter("farthest <= band"), rounds=str(iteration)
                )
                converged.write.mode("append").parquet(converged_path)
                inliers = band_lookup.join(with_distance).filter(
                    "farthest > band AND distance <= band"
                )
                price_levels = replace_materialized(
                    price_levels, inliers.select(*price_levels.columns), "clipping"
                )
        if price_levels.isEmpty():
            break
    return (
        price_levels.sparkSession.read.schema(converged.schema)
        .parquet(converged_path)
        .drop("band", "farthest")
    )
