"""Aggregation of ticks into bars, each summarising one symbol's trading over a short period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickengine.functions.columns import all_not_null, with_columns, alias_columns
from tickengine.functions.market_time import market_date, period_start, plus_seconds
from tickengine.functions.prices import percent_change, ratio_or_zero, round_to_cents
from tickengine.operators.latest import get_latest_per_key
from tickengine.operators.ticks import IS_HEARTBEAT, IS_REAL, tick_sort_key_expr

BAR_KEY = ("symbol", "start_time")
REAL_OR_FILLED = "IF(real_data_count > 0, 'real', 'filled')"

# Metrics computed for each bar.
BAR_METRIC_COLUMNS = (
    "last_data_time",
    "real_data_count",
    "filled_data_count",
    "real_or_filled",
    "vwap_price_per_sec",
    "size_per_sec",
    "volume_till_now",
    "yesterday_price",
    "price_change_percentage",
)

# Tick columns required to build bars, in addition to the symbol and timestamp.
BAR_INPUT_COLUMNS = ("type", "price", "size", "volume", "yesterday_price")


def aggregate_ticks_to_bars(
    ticks: DataFrame, arrival_id: str, seconds: int = 1
) -> DataFrame:
    """Aggregate ticks into one bar per symbol and non-empty period of ``seconds``.

    A period with only heartbeats produces a 'filled' bar with price and size 0.
    ``arrival_id`` names the column that breaks ties between ticks in the same microsecond.
    """
    if seconds < 1:
        raise ValueError("a bar lasts at least one second")
    grouped = ticks.groupBy(
        "symbol", *alias_columns(start_time=period_start("tick_time", seconds))
    )
    bars = _with_derived_bar_columns(
        grouped.agg(*alias_columns(**_tick_agg_exprs(arrival_id)))
    )
    return bars.selectExpr(
        *BAR_KEY,
        f"{plus_seconds('start_time', seconds)} AS end_time",
        *BAR_METRIC_COLUMNS,
    )


def build_windowed_bars(ticks: DataFrame, arrival_id: str) -> DataFrame:
    """Build one-second bars from a watermarked stream; ``window`` lets Spark finalise them."""
    grouped = ticks.groupBy("symbol", F.window("tick_time", "1 second"))
    bars = _with_derived_bar_columns(
        grouped.agg(*alias_columns(**_tick_agg_exprs(arrival_id)))
    )
    return bars.selectExpr(
        "symbol",
        "window",
        "window.start AS start_time",
        "window.end AS end_time",
        *BAR_METRIC_COLUMNS,
    )


def compute_partial_aggregates(ticks: DataFrame, arrival_id: str) -> DataFrame:
    """Compute mergeable partial aggregates of ``ticks`` per symbol and second."""
    sort_key = tick_sort_key_expr(arrival_id)
    sort_key_aggs = alias_columns(
        volume_order=f"max(IF({IS_REAL}, {sort_key}, NULL))",
        close_order=f"max(IF(yesterday_price IS NULL, NULL, {sort_key}))",
    )
    grouped = ticks.groupBy(
        "symbol", *alias_columns(start_time=period_start("tick_time", 1))
    )
    return grouped.agg(*alias_columns(**_tick_agg_exprs(arrival_id)), *sort_key_aggs)


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Merge rows from ``compute_partial_aggregates`` into one row per symbol and second."""
    sum_columns = ["real_data_count", "filled_data_count", "turnover", "size_per_sec"]
    max_columns = ["last_data_time", "volume_order", "close_order"]
    return partials.groupBy(*BAR_KEY).agg(
        *alias_columns(
            **{name: f"sum({name})" for name in sum_columns},
            **{name: f"max({name})" for name in max_columns},
            volume_till_now="coalesce(max_by(volume_till_now, volume_order), 0L)",
            yesterday_price="max_by(yesterday_price, close_order)",
        )
    )


def build_bars_from_aggregates(aggregates: DataFrame) -> DataFrame:
    """Build a bar from each row returned by ``compute_partial_aggregates``."""
    end_time_expr = f"{plus_seconds('start_time', 1)} AS end_time"
    return _with_derived_bar_columns(aggregates).selectExpr(
        *BAR_KEY, end_time_expr, *BAR_METRIC_COLUMNS
    )


def drop_bars_with_null_keys(stored_bars: DataFrame) -> DataFrame:
    """Drop bars with a null ``symbol`` or ``start_time``."""
    return stored_bars.filter(all_not_null(*BAR_KEY))


def get_latest_bars(stored_bars: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the most recently stored bar for each symbol and second."""
    return get_latest_per_key(
        drop_bars_with_null_keys(stored_bars), BAR_KEY, "bar_id", columns
    )


def get_traded_bars(stored_bars: DataFrame) -> DataFrame:
    """Return one ``price`` per symbol and second in which it traded, with ``trade_date``.

    Bars start on whole seconds, so deduplication leaves at most 86,400 rows per symbol and day.
    This makes it safe to sort one symbol's day in a single task.
    """
    traded = stored_bars.filter("size_per_sec > 0 AND vwap_price_per_sec > 0")
    priced = traded.withColumnRenamed("vwap_price_per_sec", "price")
    bars = get_latest_bars(priced, ["price", "size_per_sec", "price_change_percentage"])
    return with_columns(bars, trade_date=market_date("start_time"))


def _tick_agg_exprs(arrival_id: str) -> dict[str, str]:
    sort_key = tick_sort_key_expr(arrival_id)
    return {
        "last_data_time": "max(tick_time)",
        "real_data_count": f"count_if({IS_REAL})",
        "filled_data_count": f"count_if({IS_HEARTBEAT})",
        "turnover": f"coalesce(sum(IF({IS_REAL}, price * size, NULL)), 0)",
        "size_per_sec": f"coalesce(sum(IF({IS_REAL}, size, NULL)), 0)",
        "volume_till_now": f"coalesce(max_by(volume, IF({IS_REAL}, {sort_key}, NULL)), 0L)",
        "yesterday_price": f"max_by(yesterday_price, IF(yesterday_price IS NULL, NULL, {sort_key}))",
    }


def _with_derived_bar_columns(aggregates: DataFrame) -> DataFrame:
    vwap = ratio_or_zero("turnover", "size_per_sec")
    return with_columns(
        aggregates,
        real_or_filled=REAL_OR_FILLED,
        vwap_price_per_sec=vwap,
        price_change_percentage=round_to_cents(percent_change(vwap, "yesterday_price")),
    )
