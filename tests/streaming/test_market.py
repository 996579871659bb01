"""Tests for alerts, trading bursts and the quote board across job restarts."""

from datetime import timedelta

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import MIDNIGHT, TODAY, at, bar, heartbeat, message, trade, write_rows
from tickengine.streaming.charts.board import quote_board_job, read_quote_board
from tickengine.streaming.market.alerts import (
    price_alerts_job,
    read_price_alerts,
    read_stale_alerts,
    stale_alerts_job,
    stream_stale_symbol_alerts,
)
from tickengine.streaming.market.bursts import BURST_FIELDS, bursts_job
from tickengine.streaming.sinks import read_append_sink


def test_price_alerts_are_deduplicated_and_use_each_days_reference_price(
    spark, topic, tmp_path
):
    def write_reference_price(day: int) -> None:
        row = {
            "symbol": "A",
            "trade_date": TODAY + timedelta(day),
            "yesterday_price": 100.0,
        }
        write_rows(
            tmp_path / "closes" / f"{day}.parquet", "reference_prices", [row], day
        )

    settings = topic.reader()
    write_reference_price(0)
    job = price_alerts_job(spark, settings, f"{tmp_path}/closes", threshold=5)
    topic.deliver(
        message(trade(0, 104.99)), message(trade(1, 104.995)), message(trade(2, 110.0))
    )
    job.run()
    write_reference_price(1)
    topic.deliver(
        message(trade(3, 120.0)),
        message(trade(4, 95.0)),
        message(trade(MIDNIGHT, 105.0)),
    )
    job.run()

    expected = [(2, "up"), (5, "down"), (6, "up")]
    assert (
        collect_rows(read_price_alerts(spark, settings.sink), "record_id", "direction")
        == expected
    )
    assert (
        collect_rows(spark.read.parquet(settings.sink), "record_id", "direction")
        == expected
    )


def test_delayed_trade_merges_two_bursts(spark, topic):
    topic.deliver(trade(0), trade(4), heartbeat(5), trade(6.000001), table="ticks")
    bursts_job(spark, topic.reader()).run()
    topic.deliver(trade(2, received_at=at(32)), table="ticks")
    settings = topic.reader(until="end_of_input")
    bursts_job(spark, settings).run()
    bursts = read_append_sink(spark, settings.sink, BURST_FIELDS)
    assert_rows_equal(
        bursts.select("first_time", "last_time", "trade_count"),
        [(at(0), at(4), 3), (at(6.000001), at(6.000001), 1)],
    )


def test_idle_period_ends_on_trade_missing_bar_or_end_of_input(spark, tables):
    pattern = "qqqqqRqqqqqq.qqqqRqqqqq"
    bars = [
        bar(n, size=int(kind == "R")) for n, kind in enumerate(pattern) if kind != "."
    ]
    alerts = stream_stale_symbol_alerts(spark, tables(bar_messages=map(message, bars)))
    assert_rows_equal(
        alerts.drop("symbol"),
        [
            (at(0), at(5), 5, True),
            (at(6), at(12), 6, False),
            (at(18), at(23), 5, False),
        ],
    )


def test_stale_alert_is_emitted_while_symbol_is_idle_and_then_updated(spark, topic):
    settings = topic.reader()

    def run_and_get_alerts(*bars: tuple[int, int]) -> list[tuple]:
        topic.deliver(
            *(message(bar(second, size=size), bars[-1][0]) for second, size in bars)
        )
        stale_alerts_job(spark, settings).run()
        alerts = read_stale_alerts(spark, settings.sink)
        return collect_rows(alerts, "quiet_from", "quiet_seconds", "resumed")

    def make_idle_bars(start: int, stop: int) -> list[tuple[int, int]]:
        return [(second, 0) for second in range(start, stop)]

    assert run_and_get_alerts(*make_idle_bars(0, 5)) == [(at(0), 5, False)]
    assert run_and_get_alerts((2, 1), *make_idle_bars(5, 30)) == [(at(3), 27, False)]
    assert run_and_get_alerts(*make_idle_bars(30, 60)) == [(at(3), 57, False)]
    assert run_and_get_alerts(*make_idle_bars(60, 80), (80, 1)) == [(at(3), 77, True)]


def test_quote_board_ignores_previous_day_trades_and_writes_only_changed_symbols(
    spark, topic
):
    settings = topic.reader()
    other_symbol_ticks = [heartbeat(0, symbol=f"S{index}") for index in range(20)]
    topic.deliver(trade(MIDNIGHT + 5, 10.0, 2), *other_symbol_ticks, table="ticks")
    quote_board_job(spark, settings).run()
    topic.deliver(
        trade(9, 99.0, 50), trade(MIDNIGHT + 1, 12.0, 3), heartbeat(7), table="ticks"
    )
    quote_board_job(spark, settings).run()
    assert_rows_equal(
        read_quote_board(spark, settings.sink).drop("trade_date", "bid", "ask"),
        [("A", at(MIDNIGHT + 5), 10.0, 2, 12.0, 10.0, 5, at(7))],
    )
    assert collect_rows(
        spark.read.parquet(settings.sink).filter("revision = 1"), "symbol"
    ) == [("A",)]
