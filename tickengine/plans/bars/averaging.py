"""Moving averages over the bar store and over closing prices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, first_match
from tickengine.functions.prices import round_to_cents
from tickengine.operators.averages import (
    AVERAGE_KEY,
    HORIZONS,
    WINDOW_BOUNDS,
    WINDOW_TOTALS,
    sliding_averages,
)
from tickengine.operators.bars import (
    BAR_KEY,
    get_latest_bars,
    drop_bars_with_null_keys,
    get_traded_bars,
)
from tickengine.operators.day_blocks import (
    IS_IN_OWN_BLOCK,
    explode_to_day_blocks,
    trailing_window_sql,
)
from tickengine.operators.exponential import with_ema
from tickengine.operators.previous_close import get_previous_closes
from tickengine.sources.tables import read_table


def sliding_averages_with_bounds(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Recompute all sliding averages from the bar store, with their first and last bar times.

    This is the batch equivalent of the streaming averages: one row per symbol, horizon and
    non-empty window. Windows slide every second, so the earliest start before a symbol's first bar.
    """
    bars = drop_bars_with_null_keys(read_table(spark, data_dir, "stored_bars"))
    return sliding_averages(bars, horizons, extras=WINDOW_BOUNDS).select(
        *AVERAGE_KEY, "end_time", *WINDOW_BOUNDS, "sma_value", *WINDOW_TOTALS
    )


def rolling_averages(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add trailing averages to each stored bar so that charts do not need a join."""
    stored_bars = read_table(spark, data_dir, "stored_bars")
    bars = get_latest_bars(stored_bars, ["vwap_price_per_sec", "size_per_sec"])
    return with_trailing_averages(bars, horizons)


def with_trailing_averages(
    bars: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Add ``sma_<n>`` and ``count_<n>`` over the traded bars in the n seconds ending with each bar.

    ``bars`` must have one row per symbol and second. The average is 0 if there are no traded bars.
    """
    with_price = with_columns(
        bars, price="IF(size_per_sec <> 0, vwap_price_per_sec, NULL)"
    )
    sma_exprs = {
        f"sma_{n}": round_to_cents(f"coalesce(avg(price) {trailing_window_sql(n)}, 0)")
        for n in horizons
    }
    count_exprs = {
        f"count_{n}": f"count(price) {trailing_window_sql(n)}" for n in horizons
    }
    return (
        with_columns(
            explode_to_day_blocks(with_price, look_back=max(horizons) - 1),
            **sma_exprs,
            **count_exprs,
        )
        .filter(IS_IN_OWN_BLOCK)
        .select(*BAR_KEY, "vwap_price_per_sec", *sma_exprs, *count_exprs)
    )


def exponential_averages(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Compute exponential moving averages over ``horizons`` traded bars, reset per symbol and day.

    EMAs react to price changes faster than SMAs. Each step is one traded bar, not one second.
    """
    return with_ema(
        get_traded_bars(read_table(spark, data_dir, "stored_bars")), horizons
    )


def daily_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each symbol's last 5, 10 and 15 closes and classify the trend by SMA ordering."""
    valid_prices = read_table(spark, data_dir, "reference_prices").filter(
        "yesterday_price > 0"
    )
    return with_daily_trend(get_previous_closes(valid_prices))


def with_daily_trend(closes: DataFrame) -> DataFrame:
    """Add ``sma_<n>`` (null until a symbol has n closes) and ``trend`` to the daily closes."""
    sma_exprs = {}
    for days in HORIZONS:
        # With one row per day, even a symbol's whole history is a small partition.
        window = (
            f"OVER (PARTITION BY symbol ORDER BY trade_date ROWS {days - 1} PRECEDING)"
        )
        mean = round_to_cents(f"avg(yesterday_price) {window}")
        sma_exprs[f"sma_{days}"] = f"IF(count(*) {window} = {days}, {mean}, NULL)"
    trend = first_match(
        up="sma_5 > sma_10 AND sma_10 > sma_15",
        down="sma_5 < sma_10 AND sma_10 < sma_15",
        mixed="sma_15 IS NOT NULL",
    )
    return with_columns(with_columns(closes, **sma_exprs), trend=trend)
