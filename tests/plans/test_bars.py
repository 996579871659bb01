"""Test batch bar and moving average jobs against hand-calculated values."""

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.rows import MIDNIGHT, at, bar, heartbeat, trade
from tickengine.definitions import load_job_sql
from tickengine.plans.bars.averaging import (
    exponential_averages,
    rolling_averages,
    sliding_averages_with_bounds,
)
from tickengine.plans.bars.building import carry_forward_prices, second_bars
from tickengine.plans.feed.archive import fill_quiet_seconds
from tickengine.session import temporary_conf


def test_bars_compute_vwap_and_keep_heartbeat_only_seconds(spark, tables):
    ticks = [
        trade(0.1, 568.0, 10, volume=10),
        trade(0.9, 570.0, 30, volume=40),
        heartbeat(1.5),
        trade(2.2, 570.0, 5, volume=45),
        heartbeat(2.8),
    ]
    bars_df = second_bars(
        spark, tables(ticks=[{**tick, "yesterday_price": 200.0} for tick in ticks])
    )
    assert_rows_equal(
        bars_df.drop("symbol", "end_time", "yesterday_price"),
        [
            (at(0), at(0.9), 2, 0, "real", 569.5, 40, 40, 184.75),
            (at(1), at(1.5), 0, 1, "filled", 0.0, 0, 0, -100.0),
            (at(2), at(2.8), 1, 1, "real", 570.0, 5, 45, 185.0),
        ],
    )


def test_tick_id_breaks_timestamp_ties(spark, tables):
    ticks = [
        trade(0.5, volume=1, yesterday_price=1.0, tick_id=-(2**63)),
        trade(0.5, volume=2, yesterday_price=None, tick_id=5),
        trade(0.499999, volume=3, yesterday_price=3.0, tick_id=2**63 - 1),
    ]
    bars_df = second_bars(spark, tables(ticks=ticks))
    assert_rows_equal(bars_df.select("volume_till_now", "yesterday_price"), [(2, 1.0)])


def test_bars_are_written_in_time_order(spark, odd_dir, tmp_path):
    with temporary_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        second_bars(spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("bars/part-*"))
    start_times = [
        row.start_time
        for path in files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert len(files) > 1
    assert start_times == sorted(start_times)


def test_windows_start_before_first_bar_and_exclude_filled_prices(spark, tables):
    data_dir = tables(stored_bars=[bar(0, 569.5, 40), bar(1, size=0), bar(2, 570.0, 5)])
    windows_df = sliding_averages_with_bounds(spark, data_dir, horizons=[5])
    assert_rows_equal(
        windows_df.select(
            "start_time", "sma_value", "count_of_vwap", "window_data_count"
        ),
        [
            (at(-4), 569.5, 1, 1),
            (at(-3), 569.5, 1, 2),
            *((at(start), 569.75, 2, 3) for start in (-2, -1, 0)),
            (at(1), 570.0, 1, 2),
            (at(2), 570.0, 1, 1),
        ],
    )


@pytest.mark.parametrize("horizons", [[], [0], [5, 5]])
def test_rejects_invalid_horizons(spark, empty_dir, horizons):
    with pytest.raises(ValueError, match="horizons"):
        sliding_averages_with_bounds(spark, empty_dir, horizons)


def test_rolling_average_uses_time_based_window_across_midnight(spark, tables):
    bars = [bar(MIDNIGHT - 3, 10.0), bar(MIDNIGHT + 1, 20.0), bar(MIDNIGHT + 2, 60.0)]
    averages_df = rolling_averages(spark, tables(stored_bars=bars))
    assert_rows_equal(
        averages_df.select("sma_5", "sma_10"),
        [(10.0, 10.0), (15.0, 15.0), (40.0, 30.0)],
    )


def test_forward_fill_covers_full_day_gap_but_stops_at_midnight(spark, tables):
    seconds = [0, MIDNIGHT - 2, MIDNIGHT + 2]
    data_dir = tables(stored_bars=map(bar, seconds), ticks=map(trade, seconds))
    price_stats_df = carry_forward_prices(spark, data_dir).selectExpr(
        "count(*)", "max(stale_seconds)"
    )
    assert_rows_equal(price_stats_df, [(MIDNIGHT, MIDNIGHT - 3)])
    heartbeats_df = fill_quiet_seconds(spark, data_dir)
    heartbeat_stats_df = heartbeats_df.selectExpr(
        "count(*)", "min(tick_time)", "max(tick_time)"
    )
    assert_rows_equal(heartbeat_stats_df, [(MIDNIGHT - 3, at(1), at(MIDNIGHT - 3))])


def test_exponential_averages_preserve_state_across_arrow_batches(spark, odd_dir):
    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        averages_df = exponential_averages(spark, odd_dir)
        assert_matches_sql(averages_df, load_job_sql(exponential_averages), odd_dir)
