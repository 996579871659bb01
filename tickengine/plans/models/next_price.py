"""Predict a symbol's next traded price from its recent bars.

An example is a traded bar that is followed by another within five seconds. The models are trained
on all days except the last, which is held out for testing.
"""

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import MARKET_ZONE, plus_seconds
from tickengine.functions.prices import EPSILON, zero_below
from tickengine.operators.averages import HORIZONS
from tickengine.operators.bars import BAR_KEY, get_traded_bars
from tickengine.operators.day_blocks import (
    IS_IN_OWN_BLOCK,
    explode_to_day_blocks,
    range_window_sql,
    trailing_window_sql,
)
from tickengine.sources.reports import write_report
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.tables import read_table

_LOOKBACK_SECONDS = max(HORIZONS) - 1
_LOOKAHEAD_SECONDS = 5

# Relative gap between each moving average and the price: average / price - 1.
_GAP_COLUMNS = [f"gap_{seconds}" for seconds in HORIZONS]

# Use basis points on a signed log scale so that one outlier price cannot dominate the classifier.
_MOVE_COLUMNS = [*_GAP_COLUMNS, "last_move"]
_MOVE_FEATURES = {
    **{
        f"{column}_side": f"signum({zero_below(column, EPSILON)})"
        for column in _MOVE_COLUMNS
    },
    **{
        f"{column}_size": f"signum({column}) * log1p(10000 * abs({column}))"
        for column in _MOVE_COLUMNS
    },
    "activity": "ln(recent_bars)",
    "lots": "ln(size_per_sec)",
}


def forecast_next_vwap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear model of the next return on moving average gaps; predict the last day.

    A single pass computes a Gram matrix of the five variables for each day. These small matrices
    are sufficient for both the exact least-squares fit and its error on the last day.
    """
    output_path = resolve_output_folder(spark, output_dir)
    stored_bars = read_table(spark, data_dir, "stored_bars")
    gram_matrices = _compute_daily_gram_matrices(
        _build_examples(stored_bars), ["1D", *_GAP_COLUMNS, "(next_price / price - 1)"]
    )
    last_day = max(gram_matrices, default=date.max)
    dim = len(_GAP_COLUMNS) + 2
    train_gram = sum(
        (gram for day, gram in gram_matrices.items() if day < last_day),
        np.zeros((dim, dim)),
    )
    weights = (
        np.linalg.pinv(train_gram[:-1, :-1], rcond=1e-14, hermitian=True)
        @ train_gram[:-1, -1]
    )

    model = dict(zip(["intercept", *_GAP_COLUMNS], weights.tolist(), strict=True))
    write_report(spark, output_path, "model", model)
    write_report(
        spark,
        output_path,
        "error",
        _compute_return_rmse(gram_matrices.get(last_day), weights),
    )
    predicted_return = _linear_model_expr(
        model["intercept"], {column: model[column] for column in _GAP_COLUMNS}
    )
    return _build_examples_for_day(stored_bars, last_day).selectExpr(
        *BAR_KEY,
        "price",
        "next_price",
        f"price * (1 + {predicted_return}) AS predicted_price",
    )


def predict_next_move(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier of whether the next price is higher; score the last day."""
    output_path = resolve_output_folder(spark, output_dir)
    examples = materialize(
        build_classifier_examples(read_table(spark, data_dir, "stored_bars")),
        "examples",
    )
    first_day, last_day = examples.selectExpr(
        "min(trade_date)", "max(trade_date)"
    ).first()

    if first_day == last_day:
        scored = with_columns(examples, up_probability="0.5D")
    else:
        assembler = VectorAssembler(
            inputCols=list(_MOVE_FEATURES), outputCol="features"
        )
        classifier = LogisticRegression(
            regParam=0.1, maxIter=25, tol=1e-4, family="binomial"
        )
        model = Pipeline(stages=[assembler, classifier]).fit(
            examples.filter(f"trade_date < '{last_day}'")
        )
        model.save(f"{output_path}/model")
        lr_model = model.stages[-1]
        log_odds = _linear_model_expr(
            lr_model.intercept,
            dict(zip(_MOVE_FEATURES, lr_model.coefficients, strict=True)),
        )
        scored = with_columns(
            examples.filter(f"trade_date = '{last_day}'"),
            up_probability=f"1 / (1 + exp(-{log_odds}))",
        )
    predictions = scored.selectExpr(*BAR_KEY, "label = 1 AS went_up", "up_probability")
    write_report(spark, output_path, "quality", _compute_auc_metrics(predictions))
    return predictions


def build_classifier_examples(stored_bars: DataFrame) -> DataFrame:
    """Build examples from stored bars with the ``label`` and features the saved classifier uses."""
    return _build_examples(stored_bars).select(
        *BAR_KEY,
        "trade_date",
        *alias_columns(label="double(next_price > price)", **_MOVE_FEATURES),
    )


def _build_examples(stored_bars: DataFrame) -> DataFrame:
    """Build examples with point-in-time features and the ``next_price`` target."""
    gap_exprs = {
        column: f"avg(price) {trailing_window_sql(seconds)} / price - 1"
        for column, seconds in zip(_GAP_COLUMNS, HORIZONS, strict=True)
    }
    bars = with_columns(
        explode_to_day_blocks(
            get_traded_bars(stored_bars), _LOOKBACK_SECONDS, _LOOKAHEAD_SECONDS
        ),
        **gap_exprs,
        last_move=f"coalesce(price / last(price) {range_window_sql(-_LOOKBACK_SECONDS, -1)} - 1, 0)",
        recent_bars=f"count(*) {range_window_sql(-_LOOKBACK_SECONDS, 0)}",
        next_price=f"first(price) {range_window_sql(1, _LOOKAHEAD_SECONDS)}",
    )
    return bars.filter(f"{IS_IN_OWN_BLOCK} AND next_price IS NOT NULL")


def _build_examples_for_day(stored_bars: DataFrame, day: date) -> DataFrame:
    """Build one day's examples without scanning bars before its lookback window."""
    lookback_start = plus_seconds(
        f"TIMESTAMP '{day} 00:00:00{MARKET_ZONE}'", -_LOOKBACK_SECONDS
    )
    return _build_examples(
        stored_bars.filter(f"start_time >= {lookback_start}")
    ).filter(f"trade_date = '{day}'")


def _linear_model_expr(intercept: float, weights: Mapping[str, float]) -> str:
    """Return a fitted linear model as a SQL expression so that scoring stays in Spark codegen."""
    terms = [f"{float(weight)}D * {column}" for column, weight in weights.items()]
    # The intercept is infinite if all training examples have the same label.
    return f"(double('{intercept}') + {' + '.join(terms)})"


def _compute_daily_gram_matrices(
    examples: DataFrame, variables: list[str]
) -> dict[date, np.ndarray]:
    """Compute each day's Gram matrix (sums of pairwise products) of ``variables``."""
    sum_exprs = ", ".join(
        f"sum({row} * {column})" for row in variables for column in variables
    )
    daily_rows = (
        examples.groupBy("trade_date")
        .agg(*alias_columns(sums=f"array({sum_exprs})"))
        .collect()
    )
    return {day: np.reshape(sums, (len(variables), -1)) for day, sums in daily_rows}


def _compute_return_rmse(
    gram_matrix: np.ndarray | None, weights: np.ndarray
) -> dict[str, float]:
    """Compute the RMSE of predicted returns for the model and for a no-change baseline."""
    if gram_matrix is None:
        return {"examples": 0}
    example_count = gram_matrix[0, 0]
    residual_weights = np.append(-weights, 1)
    return {
        "examples": int(example_count),
        "rmse": float(
            np.sqrt(
                max(residual_weights @ gram_matrix @ residual_weights, 0)
                / example_count
            )
        ),
        "rmse_of_no_change": float(np.sqrt(gram_matrix[-1, -1] / example_count)),
    }


def _compute_auc_metrics(predictions: DataFrame) -> dict[str, float | None]:
    example_count, positive_count = predictions.selectExpr(
        "count(*)", "count_if(went_up)"
    ).first()
    auc = None
    if 0 < positive_count < example_count:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="up_probability")
        auc = evaluator.evaluate(with_columns(predictions, label="double(went_up)"))
    return {"examples": example_count, "rises": positive_count, "area_under_roc": auc}
