"""Small examples with hand-computed results, covering ties, nulls, boundaries and date rollover.

All rows, including the malformed messages, are synthetic.
"""

from datetime import timedelta
from math import hypot, log
from typing import NamedTuple

import pytest

from tests.compare import assert_rows_equal
from tests.rows import (
    MIDNIGHT,
    TODAY,
    at,
    make_average,
    bar,
    frame,
    heartbeat,
    message,
    trade,
)
from tickengine.catalog import BATCH_JOBS, REPLAYS

TOMORROW = TODAY + timedelta(1)
JOBS = {job.__name__: job for job in BATCH_JOBS + REPLAYS}


class Example(NamedTuple):
    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]


def close(price: float | None, day_offset: int = 0, symbol: str = "A") -> dict:
    return {
        "symbol": symbol,
        "trade_date": TODAY + timedelta(day_offset),
        "yesterday_price": price,
    }


def make_routes(**partitions: int) -> list[dict]:
    return [
        {"symbol": symbol, "msg_partition": partition}
        for symbol, partition in partitions.items()
    ]


def make_messages(*payloads) -> list[dict]:
    return [message(payload) for payload in payloads]


def make_oscillating_bars(symbol: str, factor: float, slots: int = 11) -> list[dict]:
    """Build bars five seconds apart, with prices alternating between 100 and ``100 * factor``."""
    return [bar(5 * n, 100 * factor ** (n % 2), symbol=symbol) for n in range(slots)]


def make_short_and_long_ma_messages(
    end: int, short_ma: float, arrived: float = 0
) -> list[dict]:
    return [
        message(make_average(end, n, value), arrived)
        for n, value in [(5, short_ma), (15, 10.0)]
    ]


CHART_AND_FEED_EXAMPLES = {
    "chart_price_series": Example(
        {
            "bar_messages": make_messages(
                bar(MIDNIGHT, 3.0),
                bar(0, 1.0),
                bar(0, 2.0),
                bar(1, size=0),
                bar(2, type="other"),
            ),
            "ma_messages": make_messages(
                make_average(1, value=7.0),
                make_average(1, sma_value=None, sma_5=8.0),
                make_average(2, seconds=10),
                make_average(9),
            ),
        },
        "point_no time_label price sma_5",
        [
            (1, "09:00:00", 2.0, 8.0),
            (2, "09:00:01", 0.0, None),
            (3, "00:00:00", 3.0, None),
        ],
    ),
    "series_per_symbol": Example(
        {
            "stored_bars": [
                bar(5, 1.0),
                bar(0, 2.0),
                bar(5, vwap_price_per_sec=None),
                bar(MIDNIGHT),
            ]
        },
        "trade_date time_labels prices",
        [
            (TODAY, ["09:00:00", "09:00:05"], [2.0, 0.0]),
            (TOMORROW, ["00:00:00"], [100.0]),
        ],
    ),
    "serve_mixed_feed": Example(
        {
            "bar_messages": make_messages(
                bar(0, 1.0), make_average(5, value=2.0), bar(0, symbol=None), "[]"
            ),
            "ma_messages": make_messages(
                make_average(5, sma_value=None, sma_5=3.0), make_average(5, type="x")
            ),
        },
        "topic type price",
        [
            ("bars", "per_sec_data", 1.0),
            ("bars", "MA_data", 2.0),
            ("averages", "MA_data", 3.0),
        ],
    ),
    "filter_average_feed": Example(
        {
            "subscriptions": make_routes(A=0, B=1),
            "ma_messages": make_messages(
                make_average(5, type="x", start_time="soon"),
                *(make_average(5, symbol=symbol) for symbol in ("B", "a", "A ")),
                make_average(10, seconds=10),
            ),
        },
        "record_id start_time end_time",
        [(1, None, at(5))],
    ),
    "stream_bar_average_join": Example(
        {
            "bar_messages": [message(bar(0), 40), message(bar(1), 40)],
            "ma_messages": [
                message(make_average(1), arrival)
                for arrival in (9.999999, 10, 70, 70.000001)
            ],
        },
        "bar_record_id average_record_id wait_us",
        [(1, 2, -30_000_000), (1, 3, 30_000_000), (2, None, None)],
    ),
    "stream_crossover_alerts": Example(
        {
            "ma_messages": [
                *make_short_and_long_ma_messages(1, 9.0),
                *make_short_and_long_ma_messages(2, 10.0),
                *make_short_and_long_ma_messages(3, 8.0),
                *make_short_and_long_ma_messages(3, 11.0, arrived=33),
                *make_short_and_long_ma_messages(4, 9.0, arrived=34.000001),
                *make_short_and_long_ma_messages(MIDNIGHT, 9.0),
            ]
        },
        "end_time direction sma_5",
        [(at(3), "up", 11.0)],
    ),
}

FEED_EXAMPLES = {
    "enrich_reference_price": Example(
        {
            "ticks": [
                *[trade(0, 100.005, tick_id=9)] * 2,
                trade(MIDNIGHT, 100.0),
                trade(1, None),
                trade(1, symbol="Z"),
                heartbeat(2),
            ],
            "reference_prices": [
                close(50.0),
                close(100.0),
                close(None),
                close(0.0, symbol="Z"),
            ],
        },
        "tick_id yesterday_price used_default price_change_percentage",
        [
            (9, 100, False, 0.01),
            (3, 200, True, -50),
            (4, 100, False, None),
            (5, 0, False, 0),
        ],
    ),
    "dedupe_trades": Example(
        {
            "ticks": [
                *(trade(0, float(n), serial="7", tick_id=n) for n in (2, 1, 2)),
                *(trade(0, tick_id=n) for n in (3, 3, 4)),
                trade(0, type=None),
            ]
        },
        "tick_id price copy_count delivery_count",
        [(1, 1.0, 3, 2), (3, 100.0, 2, 1), (4, 100.0, 1, 1)],
    ),
    "feed_frame_census": Example(
        {
            "subscriptions": make_routes(A=0),
            "feed_frames": [
                *map(frame, ["é", "{}", '{"event":"data","data":[]}']),
                *map(frame, [trade(0, time="1"), trade(0, symbol="a")]),
                frame(trade(0), 59.999999),
                frame(trade(0), 60, event="DATA"),
            ],
        },
        "minute_start event outcome",
        [
            *((at(0), "(none)", outcome) for outcome in ("malformed", "control")),
            *(
                (at(0), "data", outcome)
                for outcome in ("no_data", "bad_trade", "unsubscribed", "accepted")
            ),
            (at(60), "DATA", "control"),
        ],
    ),
    "message_field_profile": Example(
        {
            "tick_messages": make_messages(
                '{"a": 1, "\\u0061": "1"}', '{"a": null}', '{"b": {"c": 1}}', "{}", "[]"
            )
        },
        "field_name value_kind message_count share",
        [("a", "text", 1, 0.25), ("a", "null", 1, 0.25), ("b", "object", 1, 0.25)],
    ),
    "subscription_gaps": Example(
        {
            "subscriptions": make_routes(A=0, B=1, C=2),
            "ticks": [
                trade(0, time=None),
                trade(1, symbol="B", type=None),
                trade(2, symbol="a"),
            ],
        },
        "symbol status msg_partition tick_count real_count",
        [
            ("B", "no_trades", 1, 1, 0),
            ("C", "silent", 2, 0, 0),
            ("a", "unsubscribed", None, 1, 1),
        ],
    ),
    "partition_load": Example(
        {
            "subscriptions": make_routes(a=0, B=1),
            "tick_messages": [
                *make_messages(*(trade(0, symbol=s) for s in "aBc")),
                message(None, 60),
            ],
        },
        "minute_start message_count misrouted_count unknown_count top_symbol top_count",
        [(at(0), 3, 1, 1, "B", 1), (at(60), 1, 0, 1, None, 0)],
    ),
    "lateness_bound_audit": Example(
        {"ticks": [heartbeat(30, symbol="B"), trade(0), trade(0.5), trade(25)]},
        "bound_seconds late_count affected_bars",
        [
            (0, 3, 2),
            (1, 3, 2),
            (5, 2, 1),
            (15, 2, 1),
            (30, 0, 0),
            (60, 0, 0),
            (300, 0, 0),
        ],
    ),
    "heartbeat_outages": Example(
        {"ticks": [*map(heartbeat, [0, 2, 2, 5, 9, MIDNIGHT]), *map(trade, [2, 5, 6])]},
        "gap_start gap_end trade_count kind",
        [(at(2), at(5), 0, "no_ticks"), (at(5), at(9), 1, "heartbeat_only")],
    ),
    "missed_volume_audit": Example(
        {
            "ticks": [
                trade(second, size=2, volume=volume)
                for second, volume in [
                    (0, 12),
                    (0, 10),
                    (0, 10),
                    (1, 17),
                    (2, 18),
                    (MIDNIGHT, 99),
                ]
            ]
        },
        "trade_date trade_count gap_count missed_size conflict_count first_gap_at",
        [(TODAY, 4, 1, 3, 1, at(1)), (TOMORROW, 1, 0, 0, 0, None)],
    ),
}

STORE_EXAMPLES = {
    "upsert_averages_into_store": Example(
        {
            "stored_averages": [
                make_average(5, bars=2),
                make_average(6),
                make_average(7),
            ],
            "ma_messages": make_messages(
                make_average(5, emitted_at=at(99)),
                make_average(6),
                make_average(7, emitted_at=None),
                make_average(8),
            ),
        },
        "start_time action bar_count",
        [
            (at(0), "kept", 2),
            (at(1), "updated", 1),
            (at(2), "kept", 1),
            (at(3), "inserted", 1),
        ],
    ),
    "merge_split_bars": Example(
        {
            "stored_bars": [
                bar(0, 10.0, 1, yesterday_price=1.0),
                bar(0, 20.0, 3, yesterday_price=2.0),
                bar(0, 10.0, 1, yesterday_price=1.0, emitted_at=at(9)),
                bar(0, size=0, yesterday_price=None),
            ]
        },
        "row_count piece_count size_per_sec vwap_price_per_sec yesterday_price real_or_filled",
        [(4, 3, 4, 17.5, 1.0, "real")],
    ),
    "merge_split_averages": Example(
        {
            "stored_averages": [
                *[make_average(5, value=1.0, bars=3)] * 2,
                make_average(5, value=1.02),
                make_average(5, sum_of_vwap=None),
            ]
        },
        "row_count piece_count real_data_count count_of_vwap sma_value",
        [(4, 3, 5, 4, 1.01)],
    ),
    "fill_empty_average_columns": Example(
        {
            "stored_bars": [bar(0), bar(4, size=0), bar(5), bar(20, symbol="B")],
            "stored_averages": [
                make_average(5, sma_5=7.0),
                make_average(22, bars=0, filled_data_count=None),
            ],
        },
        "sma_value data_count first_in_window last_in_window filled_columns",
        [(7.0, 1, at(0), at(4), 3), (0.0, None, None, None, 1)],
    ),
    "export_averages_for_database": Example(
        {
            "ma_messages": make_messages(
                make_average(
                    5, symbol="é" * 10, bars=2**31 - 1, emitted_at=at(MIDNIGHT - 0.5)
                ),
                make_average(5, symbol="x" * 11, bars=2**31),
                make_average(5, bars=2**31),
                make_average(MIDNIGHT + 5, emitted_at=None),
            )
        },
        "table_name reject_reason row_id emitted_local",
        [
            ("MA_table_2025_03_10", None, 1, "2025-03-11 00:00:00"),
            ("MA_table_2025_03_10", "too_long", None, None),
            ("MA_table_2025_03_10", "too_large", None, None),
            ("MA_table_2025_03_11", None, 1, None),
        ],
    ),
    "validate_stored_averages": Example(
        {
            "stored_averages": [
                make_average(
                    5, sma_5=100.005, first_in_window=at(0), last_in_window=at(4)
                ),
                make_average(6, sma_5=100.01, last_in_window=at(6)),
                make_average(7),
                make_average(7, count_of_vwap=None),
            ]
        },
        "average_id rule",
        [
            (2, "bad_value"),
            (2, "bar_outside"),
            (3, "repeated_key"),
            (4, "missing_value"),
        ],
    ),
    "daily_table_counts": Example(
        {
            "stored_bars": [
                *[bar(MIDNIGHT - 1)] * 2,
                bar(0, symbol=None),
                bar(MIDNIGHT),
            ],
            "stored_averages": [make_average(5, start_time=None)],
        },
        "table_name row_count keyless_count key_count repeated_count",
        [
            ("sec_table_2025_03_10", 3, 1, 1, 1),
            ("sec_table_2025_03_11", 1, 0, 1, 0),
            ("MA_table_unknown", 1, 1, 0, 0),
        ],
    ),
    "reconcile_stored_averages": Example(
        {
            "stored_bars": [bar(0, 10.0), bar(1, size=0)],
            "stored_averages": [
                make_average(5, value=10.005),
                make_average(4, value=10.5),
                make_average(6),
            ],
        },
        "ma_type both_count published_only recomputed_only differing_count max_gap",
        [("5_MA_data", 2, 1, 3, 1, 0.5)],
    ),
    "reconcile_stored_bars": Example(
        {
            "ticks": [
                make_tick(second)
                for second in range(3)
                for make_tick in (trade, heartbeat)
            ],
            "recorded_bars": [
                *[bar(0, 100.005)] * 2,
                bar(1, 100.006),
                bar(9),
                bar(MIDNIGHT),
            ],
        },
        "trade_date matching_count differing_count missing_count extra_count day_needs_backfill",
        [(TODAY, 1, 1, 1, 1, True), (TOMORROW, 0, 0, 0, 1, False)],
    ),
    "bar_coverage": Example(
        {
            "stored_bars": [
                bar(n, size=int(c)) for n, c in enumerate("01.010.10") if c != "."
            ]
        },
        "real_seconds filled_seconds missing_seconds longest_quiet longest_quiet_start",
        [(3, 2, 2, 2, at(2))],
    ),
    "publish_delay_report": Example(
        {
            "stored_bars": [
                bar(MIDNIGHT - 1, emitted_at=at(MIDNIGHT + n)) for n in (-1, 0, 30, 31)
            ]
        },
        "trade_date row_count early_count over_30s_count p50_us p95_us",
        [(TOMORROW, 4, 1, 1, 0, 31_000_000)],
    ),
}

MARKET_EXAMPLES = {
    "daily_moving_averages": Example(
        {
            "reference_prices": [
                *(close(n + 1, 3 * n) for n in range(5)),
                close(1.025),
                close(0.0),
            ]
        },
        "yesterday_price sma_5 trend",
        [*((price, None, None) for price in (1.025, 2.0, 3.0, 4.0)), (5.0, 3.01, None)],
    ),
    "bar_rollups": Example(
        {
            "stored_bars": [
                bar(15, 20.0, 3),
                bar(14, 9.0),
                bar(14, 10.0),
                bar(14, size=0),
            ]
        },
        "resolution period_start open_price close_price vwap",
        [
            ("15s", at(0), 10.0, 10.0, 10.0),
            ("15s", at(15), 20.0, 20.0, 20.0),
            *((resolution, at(0), 10.0, 20.0, 17.5) for resolution in ("1m", "5m")),
            ("1d", at(-9 * 3600), 10.0, 20.0, 17.5),
        ],
    ),
    "minute_candles": Example(
        {
            "ticks": [
                trade(1, 4.0),
                trade(1, 2.0),
                trade(240, 5.0),
                trade(300, 10.0),
                trade(2, 0.0),
            ]
        },
        "minute_start open_price close_price sma_5 sma_10",
        [(at(0), 4, 2, 3, 3), (at(240), 5, 5, 4, 4), (at(300), 10, 10, 7.5, 6)],
    ),
    "daily_summary": Example(
        {
            "ticks": [
                trade(1, 10.0),
                trade(1, 20.0),
                trade(2, 90.0, symbol="B"),
                trade(MIDNIGHT),
            ],
            "reference_prices": [close(16.0), close(0.0, symbol="B")],
        },
        "symbol trade_date close_price turnover_share price_change_percentage",
        [
            ("A", TODAY, 20, 0.25, 25),
            ("B", TODAY, 90, 0.75, 0),
            ("A", TOMORROW, 100, 1, -50),
        ],
    ),
    "running_day_vwap": Example(
        {
            "ticks": [
                *[trade(1, 20.0, 3, tick_id=9)] * 2,
                trade(1, 10.0),
                trade(MIDNIGHT, 5.0),
            ]
        },
        "tick_id trade_no day_vwap day_high day_low",
        [(3, 1, 10.0, 10.0, 10.0), (9, 2, 17.5, 20.0, 10.0), (4, 1, 5.0, 5.0, 5.0)],
    ),
    "spread_and_order_flow": Example(
        {
            "ticks": [
                *(
                    trade(0, *args, bid=99.0, ask=101.0)
                    for args in [(101, 3), (99, 1), (100, 5)]
                ),
                trade(60, bid=100.0, ask=100.0),
            ]
        },
        "minute_start mean_spread_bps buy_size sell_size other_size imbalance",
        [(at(0), 200.0, 3, 1, 5, 0.5), (at(60), None, 0, 0, 1, None)],
    ),
    "volume_by_price": Example(
        {
            "ticks": [
                trade(0, 3.0, 2),
                *[trade(1, 2.0)] * 2,
                trade(2, 1.0),
                trade(3, 9.0, 0),
            ]
        },
        "price size_share cumulative_size is_peak",
        [(1.0, 0.2, 1, False), (2.0, 0.4, 3, True), (3.0, 0.4, 5, False)],
    ),
    "volatility_and_drawdown": Example(
        {
            "stored_bars": [
                *map(bar, range(4), [10.0, 5.0, 20.0, 10.0]),
                bar(MIDNIGHT, 1.0),
            ]
        },
        "volatility max_drawdown trough_time peak_price",
        [
            (hypot(log(2), log(4), log(2)), 0.5, at(1), 10.0),
            (0.0, 0.0, at(MIDNIGHT), 1.0),
        ],
    ),
    "price_and_volume_spikes": Example(
        {
            "stored_bars": [
                *map(bar, range(5)),
                bar(15, 100.01, 5),
                bar(16, 100, 10),
                bar(19, 1),
            ]
        },
        "start_time history_count history_size price_break size_spike",
        [(at(15), 5, 5, "above", False), (at(16), 5, 9, "none", True)],
    ),
    "crossover_outcomes": Example(
        {"stored_bars": [*map(bar, [0, 5, 10, 40, 41], [10.0, 8.0, 12.0, 24.0, 24.0])]},
        "start_time direction sma_5 sma_15 later_price price_ratio",
        [(at(10), "up", 12.0, 10.0, 24.0, 2.0)],
    ),
    "market_breadth": Example(
        {
            "stored_bars": [
                *[bar(0, 99.0), bar(14, 101.0), bar(MIDNIGHT)],
                bar(15, symbol="B", price_change_percentage=None),
            ]
        },
        "slot_start up_count down_count flat_count unknown_count traded_size",
        [
            (at(0), 1, 0, 0, 0, 2),
            (at(15), 1, 0, 0, 1, 1),
            (at(MIDNIGHT), 0, 0, 1, 0, 1),
        ],
    ),
    "return_correlations": Example(
        {
            "stored_bars": [
                *make_oscillating_bars("b", 2),
                *make_oscillating_bars("C", 0.5),
                *make_oscillating_bars("D", 1),
                *make_oscillating_bars("E", 2, 10),
            ]
        },
        "symbol_a symbol_b slot_count correlation",
        [("C", "b", 10, -1.0), ("C", "D", 10, None), ("D", "b", 10, None)],
    ),
    "market_beta": Example(
        {
            "stored_bars": [
                *make_oscillating_bars("A", 4, slots=13),
                *make_oscillating_bars("B", 2),
            ]
        },
        "symbol slot_count beta",
        [("A", 10, 2.0), ("B", 10, 0.5)],
    ),
}
EXAMPLES = CHART_AND_FEED_EXAMPLES | FEED_EXAMPLES | STORE_EXAMPLES | MARKET_EXAMPLES


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_returns_expected_rows(for_its_job, tables, job):
    def check(spark, job):
        example = EXAMPLES[job]
        result_df = JOBS[job](spark, tables(**example.tables))
        assert_rows_equal(result_df.select(*example.columns.split()), example.rows)

    for_its_job(check)
