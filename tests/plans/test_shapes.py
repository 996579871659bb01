"""Test the physical plan properties that determine how the core jobs scale."""

import re

import pytest

from tickengine.operators.bars import aggregate_ticks_to_bars
from tickengine.operators.ticks import filter_valid_ticks
from tickengine.plans.bars.averaging import sliding_averages_with_bounds
from tickengine.plans.charts.series import chart_price_series
from tickengine.plans.market.breadth import top_movers
from tickengine.plans.market.trading import trades_asof_average
from tickengine.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_bar_aggregation_uses_one_shuffle_and_no_sort(spark, odd_dir, plan_of):
    plan = plan_of(
        aggregate_ticks_to_bars(
            filter_valid_ticks(read_table(spark, odd_dir, "ticks")), "tick_id"
        )
    )
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan


def test_bars_are_exploded_into_windows_after_last_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(sliding_averages_with_bounds(spark, odd_dir))
    assert plan.count("Exchange") == 2
    assert re.search(r"Generate explode.*\[age#", plan).start() < plan.index("Exchange")


def test_chart_point_numbering_scans_each_topic_once(spark, odd_dir, plan_of):
    points = chart_price_series(spark, odd_dir)
    points.collect()
    assert plan_of(points).partition("== Initial Plan ==")[0].count("FileScan") == 2


def test_ranking_prunes_scan_and_applies_limit_before_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(top_movers(spark, odd_dir), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThan\(size_per_sec,0\)", plan)
    assert "emitted_at" not in plan
    assert re.search(r"row_number\(\), 10, Partial", plan)


def test_asof_join_avoids_expensive_joins_and_python_udfs(spark, odd_dir, plan_of):
    plan = plan_of(trades_asof_average(spark, odd_dir))
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)
