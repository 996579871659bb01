"""Tests for price rounding, the market calendar and timestamp parsing."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.rows import MIDNIGHT, at, create_df
from tickengine.functions.market_time import (
    DAY,
    market_date,
    period_start,
    rounded_local_text,
)
from tickengine.functions.prices import round_to_cents
from tickengine.functions.strict_json import parse_epoch_micros, parse_iso_timestamp


@pytest.fixture
def assert_maps(spark):
    def check(expression: str, data_type: str, expected: dict) -> None:
        df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert_rows_equal(df.selectExpr("x", expression), expected.items())

    return check


def test_round_to_cents_rounds_half_away_from_zero_despite_float_error(assert_maps):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.6749999999: 2.68,
        2.674999: 2.67,
        -0.001: 0.0,
        None: None,
    }
    assert_maps(round_to_cents("x"), "double", cases)


def test_round_to_cents_matches_decimal_arithmetic(spark):
    rng = Random(3)
    values = [rng.uniform(-1, 1) * 10 ** rng.randrange(16) for _ in range(3000)]
    values += [
        rng.randrange(10**7) / 1000 + rng.uniform(-2e-5, 2e-5) for _ in range(3000)
    ]
    rounded = create_df(spark, "x double", [(value,) for value in values]).selectExpr(
        "x", round_to_cents("x")
    )
    for value, actual in collect_rows(rounded):
        decimal_value = Decimal(repr(value)).quantize(Decimal("1e-8"), ROUND_HALF_UP)
        assert actual == float(decimal_value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_market_date_rolls_over_at_taipei_midnight(assert_maps):
    before = at(MIDNIGHT - 0.000001)
    after = at(MIDNIGHT)
    assert_maps(
        market_date("x"),
        "timestamp",
        {before: date(2025, 3, 10), after: date(2025, 3, 11)},
    )
    assert_maps(
        period_start("x", DAY), "timestamp", {before: at(MIDNIGHT - DAY), after: after}
    )


def test_local_time_formatting_rounds_half_up_across_midnight(assert_maps):
    cases = {
        at(0.499999): "2025-03-10 09:00:00",
        at(MIDNIGHT - 0.5): "2025-03-11 00:00:00",
    }
    assert_maps(rounded_local_text("x"), "timestamp", cases)


def test_parse_epoch_micros_requires_exactly_sixteen_ascii_digits(assert_maps):
    invalid_inputs = [
        "1741568400000",
        "1741568400000000000",
        "+741568400000000",
        " 741568400000000",
        "174156840000000\n",
        "1741568400000.00",
        "１７４１５６８４００００００００",
        "",
    ]
    cases = {"1741568400000001": at(0.000001), "0741568400000000": at(-(10**9))}
    assert_maps(
        parse_epoch_micros("x"), "string", {**cases, **dict.fromkeys(invalid_inputs)}
    )


def test_parse_iso_timestamp_requires_utc_offset(assert_maps):
    cases = {
        "2025-03-10T09:00:01.000+08:00": at(1),
        "2025-03-10T01:00:01.000002Z": at(1.000002),
        "2025-03-09T19:30:01-0530": at(1),
        "2025-03-10T09:01+08:00": at(60),
        "2025-03-10T09:00:01": None,
        "2025-03-10 09:00:01.000+08:00": None,
        "2025-02-30T09:00:01.000+08:00": None,
        "2025-03-10": None,
        "1741568400": None,
    }
    assert_maps(parse_iso_timestamp("x"), "string", cases)
