"""Estimates stay within their error bounds on inputs too large for the sketches to be exact."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import MIDNIGHT, TODAY, at, heartbeat, trade, write_tables
from tickengine.functions.market_time import DAY
from tickengine.plans.estimates.sketches import (
    estimate_activity_per_period,
    approx_busiest_symbols,
    approx_distinct_activity,
    approx_trade_size_quantiles,
)
from tickengine.session import temporary_conf
from tickengine.streaming.feed.monitors import approx_feed_latency
from tickengine.streaming.replay import BYTES_PER_TASK_CONF


@pytest.fixture(scope="module")
def trades() -> list[dict]:
    """Three minutes of skewed trades around midnight.

    One symbol accounts for a third of the trades, while thousands have a single trade.
    """
    rng = Random(8)
    rows = []
    for _ in range(60_000):
        second = MIDNIGHT + rng.randrange(-60_000, 120_000) / 1000
        symbol = rng.choice(
            ["hot", f"S{int(rng.paretovariate(0.6))}", f"R{rng.random()}"]
        )
        latency = int(rng.lognormvariate(12, 2.5)) - 20_000
        rows.append(
            trade(
                second,
                size=int(rng.lognormvariate(5, 2)) + 1,
                symbol=symbol,
                serial=rng.choice([None, "1"]),
                exchange=rng.choice([None, "MAIN"]),
                received_at=at(second) + timedelta(microseconds=latency),
                instant=at(second),
                latency=latency,
            )
        )
    return rows + rows[:3000]


@pytest.fixture(scope="module")
def data_dir(trades, tmp_path_factory) -> str:
    ignored_ticks = [trade(0, time="soon"), heartbeat(0, symbol=None)]
    return write_tables(
        tmp_path_factory.mktemp("estimates"), ticks=trades + ignored_ticks
    )


def assert_quantiles(
    values: list[int], estimates: dict[float, int], rank_error: float
) -> None:
    for quantile, estimate in estimates.items():
        assert estimate in values
        assert np.less(values, estimate).mean() <= quantile + rank_error
        assert np.less_equal(values, estimate).mean() >= quantile - rank_error


def test_trade_size_quantiles(spark, trades, data_dir):
    sizes = defaultdict(list)
    for row in trades:
        for period in ("all", str(row["instant"].date())):
            sizes[row["symbol"], period].append(row["size"])
    estimates = collect_rows(approx_trade_size_quantiles(spark, data_dir))
    assert [row[:2] for row in estimates] == sorted(sizes)
    for symbol, period, count, p50, p90, p99, max_size in estimates:
        group = sizes[symbol, period]
        assert (count, max_size) == (len(group), max(group))
        assert_quantiles(group, {0.5: p50, 0.9: p90, 0.99: p99}, rank_error=0.01)


def test_distinct_activity_and_stored_sketch_rollup(spark, trades, data_dir, tmp_path):
    trades_by_period = defaultdict(list)
    for row in trades:
        minute = row["instant"].replace(second=0, microsecond=0)
        for period in [("minute", minute), ("day", minute.replace(hour=0, minute=0))]:
            trades_by_period[period].append((row["symbol"], row["time"], row["serial"]))
    estimates = approx_distinct_activity(spark, data_dir, str(tmp_path))
    assert collect_rows(estimates, "level", "period_start") == sorted(trades_by_period)
    for level, start, count, distinct_symbols, distinct_trades in collect_rows(
        estimates
    ):
        group = trades_by_period[level, start]
        assert count == len(group)
        assert distinct_symbols == pytest.approx(
            len({symbol for symbol, _, _ in group}), rel=0.05
        )
        assert distinct_trades == pytest.approx(len(set(group)), rel=0.05)

    sketches = spark.read.parquet(f"{tmp_path}/minute_sketches")
    assert_rows_equal(
        estimate_activity_per_period(sketches, "day", DAY),
        estimates.filter("level = 'day'"),
    )


def test_busiest_symbols(spark, trades, data_dir):
    counts = Counter((row["instant"].date(), row["symbol"]) for row in trades)
    totals = Counter(row["instant"].date() for row in trades)
    estimates = collect_rows(approx_busiest_symbols(spark, data_dir))
    heavy_hitters = {
        (day, symbol)
        for (day, symbol), count in counts.items()
        if count >= totals[day] / 100
    }
    assert (TODAY, "hot") in heavy_hitters
    assert heavy_hitters <= {row[:2] for row in estimates}
    for day, symbol, estimate, total in estimates:
        assert total == totals[day]
        assert counts[day, symbol] >= total / 200 >= abs(estimate - counts[day, symbol])


def test_feed_latency_across_micro_batches(spark, trades, data_dir):
    latencies = defaultdict(list)
    for row in trades:
        minute = row["received_at"].replace(second=0, microsecond=0)
        latencies[row["exchange"] or "unknown", minute].append(row["latency"])
    with temporary_conf(spark, {BYTES_PER_TASK_CONF: "400000"}):
        report = collect_rows(approx_feed_latency(spark, data_dir))
    assert [row[:2] for row in report] == sorted(latencies)
    for exchange, minute, count, late_count, p50, p95, p99, max_latency in report:
        group = latencies[exchange, minute]
        assert (count, late_count, max_latency) == (
            len(group),
            np.greater(group, 30e6).sum(),
            max(group),
        )
        assert_quantiles(group, {0.5: p50, 0.95: p95, 0.99: p99}, rank_error=0.005)
