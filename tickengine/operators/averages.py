"""Simple moving averages of bars over sliding windows with a one-second slide.

All horizons are computed together. Windows that end on the same second share one row, in which
shorter horizons aggregate only the most recent bars. For 5, 10 and 15 seconds, each bar is
replicated 15 times instead of 30, and a stream keeps one state row instead of three.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import day_number, plus_seconds
from tickengine.functions.prices import ratio_or_zero, round_to_cents
from tickengine.operators.bars import BAR_KEY
from tickengine.operators.day_blocks import explode_to_day_blocks
from tickengine.schemas import AVERAGE_TYPE
from tickengine.session import shuffle_partitions

HORIZONS = (5, 10, 15)
AVERAGE_KEY = ("symbol", "ma_type", "start_time")
SMA_VALUE = ratio_or_zero("sum_of_vwap", "count_of_vwap")


class WindowAggregate(NamedTuple):
    """A ``sum``, ``min`` or ``max`` of an expression over the bars in a window."""

    function: str
    per_bar: str


# Only bars with a non-zero traded size contribute a price to the average.
WINDOW_TOTALS = {
    "sum_of_vwap": WindowAggregate(
        "sum", "IF(size_per_sec <> 0, coalesce(vwap_price_per_sec, 0D), 0D)"
    ),
    "count_of_vwap": WindowAggregate(
        "sum", "IF(size_per_sec <> 0 AND vwap_price_per_sec IS NOT NULL, 1, 0)"
    ),
    "window_data_count": WindowAggregate("sum", "1"),
    "real_data_count": WindowAggregate("sum", "IF(real_or_filled = 'real', 1, 0)"),
    "filled_data_count": WindowAggregate("sum", "IF(real_or_filled <> 'real', 1, 0)"),
}
WINDOW_BOUNDS = {
    "first_in_window": WindowAggregate("min", "start_time"),
    "last_in_window": WindowAggregate("max", "start_time"),
}


def ma_type(seconds: int) -> str:
    """Return the type label for a moving average over ``seconds``."""
    return f"{seconds}_{AVERAGE_TYPE}"


def sliding_averages(
    bars: DataFrame,
    horizons: Sequence[int] = HORIZONS,
    extras: Mapping[str, WindowAggregate] | None = None,
) -> DataFrame:
    """Compute one average per symbol, horizon and non-empty window, without deduplicating ``bars``.

    Bars are pre-aggregated per second and repartitioned by symbol and day before being exploded
    into their windows, so the exploded rows are never shuffled.
    """
    max_horizon = _max_horizon(horizons)
    aggregates = {**WINDOW_TOTALS, **(extras or {})}
    per_second = bars.groupBy(*BAR_KEY).agg(
        *alias_columns(
            **{
                name: f"{agg.function}({agg.per_bar})"
                for name, agg in aggregates.items()
            }
        )
    )
    # Set the partition count explicitly; Spark would size partitions by the pre-explode rows.
    partitioned = explode_to_day_blocks(
        per_second, look_back=max_horizon - 1
    ).repartition(shuffle_partitions(bars.sparkSession), "symbol", "day_block")
    exploded = partitioned.selectExpr(
        "*", f"explode(sequence(1, {max_horizon})) AS age"
    ).filter(f"day_block = {day_number('epoch_second + age - 1')}")
    merge_aggs = {
        name: WindowAggregate(agg.function, name) for name, agg in aggregates.items()
    }
    window_totals = exploded.groupBy(
        "symbol",
        "day_block",
        *alias_columns(end_time="timestamp_seconds(epoch_second + age)"),
    ).agg(*alias_columns(**_build_horizon_aggregates(merge_aggs, horizons)))
    return unpivot_horizons(window_totals, horizons, list(aggregates))


def windowed_totals(
    bars: DataFrame,
    event_time: str,
    horizons: Sequence[int],
    latest_columns: Sequence[str] = (),
    aside: Sequence[str] = (),
) -> DataFrame:
    """Aggregate a watermarked stream by symbol and ``end_time``, with columns for each horizon.

    ``event_time`` is the watermarked ``start_time``, or the ``window`` of bars aggregated in the
    same query. ``latest_columns`` are taken from the bar in the window's last second. A row with a
    non-null ``aside`` column is excluded from the sliding windows and emitted as one separate row.
    """
    sliding_window = F.window(
        event_time, f"{_max_horizon(horizons)} seconds", "1 second"
    ).alias("span")
    exploded = bars.select(
        sliding_window, *(column for column in bars.columns if column != "window")
    )
    with_age = with_columns(
        exploded, age="unix_seconds(span.end) - unix_seconds(start_time)"
    )
    for column in aside:
        with_age = with_age.filter(f"{column} IS NULL OR age = 1")
    latest_aggs = {
        column: f"max(IF(age = 1, {column}, NULL))" for column in latest_columns
    }
    window_totals = with_age.groupBy("symbol", "span", *aside).agg(
        *alias_columns(
            **_build_horizon_aggregates(WINDOW_TOTALS, horizons), **latest_aggs
        )
    )
    return with_columns(window_totals, end_time="span.end").drop("span")


def unpivot_horizons(
    window_totals: DataFrame,
    horizons: Sequence[int],
    agg_names: Sequence[str] = tuple(WINDOW_TOTALS),
    rounded: bool = True,
) -> DataFrame:
    """Unpivot per-horizon columns into averages labelled by ``ma_type``, dropping empty windows."""
    horizon_structs = []
    for seconds in horizons:
        fields = ", ".join(f"{name}_{seconds} AS {name}" for name in agg_names)
        start = plus_seconds("end_time", -seconds)
        horizon_structs.append(
            f"struct('{ma_type(seconds)}' AS ma_type, {start} AS start_time, {fields})"
        )
    sma_expr = round_to_cents(SMA_VALUE) if rounded else SMA_VALUE
    return (
        window_totals.selectExpr(
            "symbol", "end_time", f"inline(array({', '.join(horizon_structs)}))"
        )
        .filter("window_data_count > 0")
        .selectExpr(*AVERAGE_KEY, "end_time", f"{sma_expr} AS sma_value", *agg_names)
    )


def _build_horizon_aggregates(
    aggregates: Mapping[str, WindowAggregate], horizons: Sequence[int]
) -> dict[str, str]:
    return {
        f"{name}_{seconds}": f"{agg.function}(IF(age <= {seconds}, {agg.per_bar}, NULL))"
        for seconds in horizons
        for name, agg in aggregates.items()
    }


def _max_horizon(horizons: Sequence[int]) -> int:
    if not horizons or min(horizons) < 1 or len(set(horizons)) < len(horizons):
        raise ValueError("horizons must be different, positive numbers of seconds")
    return max(horizons)
