"""Test the models against brute-force reference results and on a holdout day."""

import json
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tests.rows import MIDNIGHT, at, bar, heartbeat, trade
from tickengine.definitions import with_input_ctes
from tickengine.plans.models.anomalies import FEATURE_COLUMNS, detect_unusual_trading
from tickengine.plans.models.liquidity import cluster_symbols
from tickengine.plans.models.next_price import (
    forecast_next_vwap,
    build_classifier_examples,
    predict_next_move,
)
from tickengine.sources.tables import read_table

EXAMPLES_SQL = """
SELECT symbol, start_time, trade_date, price, lead(price) OVER history AS next_price,
       avg(price) OVER (history RANGE INTERVAL 4 SECOND PRECEDING) / price - 1 AS gap_5,
       avg(price) OVER (history RANGE INTERVAL 9 SECOND PRECEDING) / price - 1 AS gap_10,
       avg(price) OVER (history RANGE INTERVAL 14 SECOND PRECEDING) / price - 1 AS gap_15,
       1::DOUBLE AS intercept
FROM traded_bars
WINDOW history AS (PARTITION BY symbol ORDER BY start_time)
QUALIFY lead(start_time) OVER history <= start_time + INTERVAL 5 SECOND
"""
LIQUIDITY_SQL = """
SELECT symbol, count(*) / count(DISTINCT trade_date), avg(size_per_sec), avg(price)
FROM traded_bars GROUP BY symbol
"""


def split_train_test(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    columns, rows = run_sql(with_input_ctes(EXAMPLES_SQL), data_dir)
    examples = pd.DataFrame(rows, columns=columns)
    is_last_day = examples.trade_date == examples.trade_date.max()
    return examples[~is_last_day], examples[is_last_day]


def area_under_roc(scores, labels) -> float:
    labels = np.asarray(labels)
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    rank_sum = pd.Series(list(scores)).rank()[labels].sum()
    return (rank_sum - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.fixture
def alternating_dir(tables) -> str:
    """Bars with collinear features, so the least-squares solution is not unique.

    Each example's windows hold at most two bars, which makes all three moving averages equal.
    """
    starts = [0, 100, 200, MIDNIGHT + 50]
    bars = [
        bar(start + step, 100 + step * step * start / 70)
        for start in starts
        for step in range(3)
    ]
    return tables(stored_bars=bars)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "alternating_dir"])
def test_forecast_matches_least_squares_fit(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    train, test = split_train_test(data_dir)
    features = ["intercept", "gap_5", "gap_10", "gap_15"]
    weights = np.linalg.lstsq(
        train[features], train.next_price / train.price - 1, rcond=1e-10
    )[0]
    predicted = test.price * (1 + test[features] @ weights)

    assert_rows_equal(
        forecast_next_vwap(spark, data_dir, str(tmp_path)),
        zip(
            test.symbol,
            test.start_time,
            test.price,
            test.next_price,
            predicted,
            strict=True,
        ),
    )
    model, metrics = (
        json.loads((tmp_path / f"{name}.json").read_text())
        for name in ("model", "error")
    )
    assert [model[name] for name in features] == pytest.approx(weights)
    relative_errors = (predicted - test.next_price) / test.price
    assert metrics["rmse"] == pytest.approx(np.sqrt(np.mean(relative_errors**2)))


def test_models_predict_no_change_without_training_data(spark, tables):
    data_dir = tables(stored_bars=[bar(0, 10.0), bar(5, 11.0), bar(11, 12.0)])
    assert_rows_equal(
        forecast_next_vwap(spark, data_dir), [("A", at(0), 10.0, 11.0, 10.0)]
    )
    assert_rows_equal(predict_next_move(spark, data_dir), [("A", at(0), True, 0.5)])


def test_classifier_handles_single_class_training_data(spark, tables):
    bars = [
        bar(0, 10.0),
        bar(1, 11.0),
        bar(2, 12.0),
        bar(MIDNIGHT, 12.0),
        bar(MIDNIGHT + 1, 11.0),
    ]
    ((_, _, went_up, probability),) = collect_rows(
        predict_next_move(spark, tables(stored_bars=bars))
    )
    assert not went_up
    assert 0.5 < probability <= 1


def test_classifier_meets_baseline_auc_on_holdout_and_is_saved(
    spark, sample_dir, tmp_path
):
    _, test = split_train_test(sample_dir)
    went_up = test.next_price > test.price
    scores = collect_rows(predict_next_move(spark, sample_dir, str(tmp_path)))
    assert_rows_equal(
        [row[:3] for row in scores],
        zip(test.symbol, test.start_time, went_up, strict=True),
    )
    auc = area_under_roc((row[3] for row in scores), went_up)
    assert auc > area_under_roc(test.gap_5, went_up) - 0.01
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)

    examples = build_classifier_examples(read_table(spark, sample_dir, "stored_bars"))
    holdout = examples.where(f"trade_date = '{test.trade_date.max()}'")
    rescored = PipelineModel.load(f"{tmp_path}/model").transform(holdout).collect()
    assert sorted(row.probability[1] for row in rescored) == pytest.approx(
        sorted(row[3] for row in scores)
    )


def test_scores_have_no_lookahead_bias(spark, tables):
    rng = Random(6)
    seconds = [*range(200), *range(MIDNIGHT, MIDNIGHT + 20)]
    bars = [bar(second, rng.choice([99.0, 100.0, 101.0])) for second in seconds]
    before, after = (
        predict_next_move(
            spark, tables(stored_bars=[*bars, bar(MIDNIGHT + 20, last_price)])
        )
        for last_price in (1.0, 500.0)
    )
    assert_rows_equal(before.drop("went_up"), after.drop("went_up"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_liquidity_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = collect_rows(cluster_symbols(spark, data_dir))
    assert_rows_equal(
        [row[:4] for row in rows], run_sql(with_input_ctes(LIQUIDITY_SQL), data_dir)[1]
    )
    log_features = np.log([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= 0.7 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("prices", "classes"), [([5.0] * 9, 1), ([5.0] * 300 + [6.0, 7.0, 900.0], 4)]
)
def test_cluster_count_matches_distinct_feature_vectors(spark, tables, prices, classes):
    data_dir = tables(
        stored_bars=[bar(0, price, symbol=f"S{n}") for n, price in enumerate(prices)]
    )
    assert {row.cluster for row in cluster_symbols(spark, data_dir).collect()} == set(
        range(classes)
    )


def generate_trades_with_anomaly(
    symbol_index: int, anomaly_minute: int, cause: str | None
) -> Iterator[dict]:
    """Yield 40 minutes of one symbol's trades; base price and size grow with ``symbol_index``."""
    rng = Random(symbol_index)
    for minute in range(40):
        multipliers = {cause: 25} if minute == anomaly_minute else {}
        has_jumped = cause == "price_change_bps" and minute >= anomaly_minute
        base_price = 20.0 * 3**symbol_index * (1.3 if has_jumped else 1)
        for trade_index in range(
            rng.randint(18, 24) * multipliers.get("trade_count", 1)
        ):
            is_outlier = "price_range_bps" in multipliers and trade_index == 0
            price = base_price * (1.1 if is_outlier else rng.uniform(0.998, 1.002))
            half_spread = (
                price * rng.uniform(0.0004, 0.0006) * multipliers.get("spread_bps", 1)
            )
            yield trade(
                60 * minute + 59 * rng.random(),
                price,
                size=rng.randint(2, 5)
                * 4**symbol_index
                * multipliers.get("mean_size", 1),
                symbol=f"S{symbol_index}",
                bid=price - half_spread,
                ask=price + half_spread,
            )


def test_injected_anomalies_rank_first_with_correct_cause(spark, tables, tmp_path):
    anomalies = [
        (index, 5 + 7 * index, cause) for index, cause in enumerate(FEATURE_COLUMNS)
    ]
    ticks = [heartbeat(0), trade(0, price=None), trade(0, symbol="only once")]
    for symbol_spec in [*anomalies, (5, 0, None)]:
        ticks += generate_trades_with_anomaly(*symbol_spec)

    scored_minutes = detect_unusual_trading(spark, tables(ticks=ticks), str(tmp_path))
    assert_rows_equal(
        scored_minutes.where("is_unusual").select(
            "symbol", "minute_start", "main_cause"
        ),
        [(f"S{index}", at(60 * minute), cause) for index, minute, cause in anomalies],
    )
    ranks, scores = zip(*collect_rows(scored_minutes, "rank", "score"), strict=True)
    assert ranks == tuple(range(1, 6 * 40 + 2))
    assert list(scores) == sorted(scores, reverse=True)
    assert spark.read.parquet(f"{tmp_path}/profiles").count() == 7
