"""Detect anomalous trading minutes relative to each symbol's baseline."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import MINUTE, period_start
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY, SYMBOL_DAY_PARTITION
from tickengine.operators.lookup import SkewAwareLookup
from tickengine.operators.running import RunningAggregate, with_running_aggregates
from tickengine.operators.ticks import SPREAD_BPS, filter_trades
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.tables import read_table, write_table

# Per-minute features. All are skewed, so they are compared on a log scale.
FEATURE_COLUMNS = (
    "price_change_bps",
    "price_range_bps",
    "mean_size",
    "spread_bps",
    "trade_count",
)
# Prices are often flat by chance, so only larger-than-usual moves count as anomalous.
_ONE_SIDED_FEATURES = ("price_change_bps", "price_range_bps")

# Weight of the market-wide variance prior, in equivalent minutes of symbol history.
_PRIOR_MINUTES = 10
# Floor the scale at about 5% so that tiny changes in a near-constant feature are not flagged.
_MIN_SCALE = 0.05
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def detect_unusual_trading(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 5.0,
) -> DataFrame:
    """Fit a baseline profile for each symbol and rank all minutes by anomaly score.

    The profiles are saved so that new data can be scored without refitting.
    """
    minute_features = materialize(
        compute_minute_features(filter_trades(read_table(spark, data_dir, "ticks"))),
        "minutes",
    )
    profiles = write_table(
        fit_profiles(minute_features),
        f"{resolve_output_folder(spark, output_dir)}/profiles",
    )
    return rank_anomalies(minute_features, profiles, threshold)


def compute_minute_features(trades: DataFrame) -> DataFrame:
    """Compute ``FEATURE_COLUMNS`` for each symbol and minute with at least one trade.

    Price change compares the median price with that of the day's previous traded minute. A level
    shift therefore shows up in the change, while an isolated outlier affects only the range.
    """
    minute_stats = trades.groupBy(
        *SYMBOL_DAY_KEY, *alias_columns(minute_start=period_start("tick_time", MINUTE))
    ).agg(
        *alias_columns(
            level="percentile_approx(price, 0.5, 100)",
            price_range_bps="10000 * ln(max(price) / min(price))",
            mean_size="avg(size)",
            spread_bps=f"avg({SPREAD_BPS})",
            trade_count="count(*)",
        )
    )
    change_expr = f"10000 * abs(ln(level / lag(level) OVER ({SYMBOL_DAY_PARTITION} ORDER BY minute_start)))"
    return with_columns(minute_stats, price_change_bps=change_expr).select(
        "symbol", "minute_start", *FEATURE_COLUMNS
    )


def rank_anomalies(
    minute_features: DataFrame, profiles: DataFrame, threshold: float
) -> DataFrame:
    """Score and rank all minutes, assigning ``rank`` 1 to the most anomalous.

    ``score`` is the Euclidean norm of the robust z-scores, and ``main_cause`` names the feature
    that contributes most. Features missing from the profile contribute zero.
    """
    zscore_exprs = {
        f"{feature}_z": _robust_zscore_expr(feature) for feature in FEATURE_COLUMNS
    }
    contributions = ", ".join(
        f"struct(abs({feature}_z) AS size, '{feature}' AS trait)"
        for feature in FEATURE_COLUMNS
    )
    scored = with_columns(
        with_columns(
            SkewAwareLookup(profiles, ["symbol"]).join(minute_features), **zscore_exprs
        ),
        score=f"round(sqrt({' + '.join(f'{z} * {z}' for z in zscore_exprs)}), 6)",
        main_cause=f"greatest({contributions}).trait",
    )
    ranked = with_running_aggregates(
        with_columns(scored, calmness="0 - score"),
        keys=[],
        order=["calmness", "symbol", "minute_start"],
        totals={"rank": RunningAggregate("sum", "1")},
    )
    return ranked.selectExpr(
        "symbol",
        "minute_start",
        "rank",
        "score",
        f"score >= {threshold} AS is_unusual",
        "IF(score > 0, main_cause, NULL) AS main_cause",
        "history_minutes",
        *FEATURE_COLUMNS,
        *zscore_exprs,
    )


def fit_profiles(minute_features: DataFrame) -> DataFrame:
    """Estimate ``<feature>_centre`` and ``<feature>_scale`` per symbol, on a log scale.

    The estimates use the median and interquartile range, which are robust to outliers. For symbols
    with little history, the variance is shrunk towards the pooled market variance.
    """
    quartile_exprs = {
        c: f"percentile_approx(log1p({c}), array(0.25, 0.5, 0.75))"
        for c in FEATURE_COLUMNS
    }
    symbol_stats = with_columns(
        minute_features.groupBy("symbol").agg(
            *alias_columns(history_minutes="count(*)", **quartile_exprs)
        ),
        **{
            f"{c}_variance": f"pow(({c}[2] - {c}[0]) / {_IQR_PER_STDDEV}, 2)"
            for c in FEATURE_COLUMNS
        },
        weight="history_minutes - 1",
    )
    pooled_variances = symbol_stats.selectExpr(
        *(
            f"coalesce(try_divide(sum(weight * {c}_variance), sum(weight)), 0)"
            for c in FEATURE_COLUMNS
        )
    ).first()
    profile_exprs = {}
    for feature, pooled_variance in zip(FEATURE_COLUMNS, pooled_variances, strict=True):
        weighted_sum = (
            f"weight * {feature}_variance + {_PRIOR_MINUTES * pooled_variance}D"
        )
        profile_exprs[f"{feature}_centre"] = f"{feature}[1]"
        profile_exprs[f"{feature}_scale"] = (
            f"greatest(sqrt(({weighted_sum}) / (weight + {_PRIOR_MINUTES})), {_MIN_SCALE})"
        )
    return symbol_stats.select(
        "symbol", "history_minutes", *alias_columns(**profile_exprs)
    )


def _robust_zscore_expr(feature: str) -> str:
    zscore = f"coalesce((log1p({feature}) - {feature}_centre) / {feature}_scale, 0)"
    return f"greatest({zscore}, 0)" if feature in _ONE_SIDED_FEATURES else zscore
