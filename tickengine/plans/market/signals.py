"""Per-symbol trading signals and risk metrics computed from traded bars."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, first_match, alias_columns
from tickengine.functions.prices import (
    EPSILON,
    crossover_direction,
    round_to_cents,
    zero_below,
)
from tickengine.operators.bars import BAR_KEY, get_traded_bars
from tickengine.operators.day_blocks import (
    DAY_BLOCK_WINDOW,
    SYMBOL_DAY_KEY,
    IS_IN_OWN_BLOCK,
    SYMBOL_DAY_PARTITION,
    SYMBOL_DAY_WINDOW,
    explode_to_day_blocks,
    range_window_sql,
    trailing_window_sql,
)
from tickengine.sources.tables import read_table

# Prevents floating-point error from triggering a breakout when the price is constant.
_BAND_TOLERANCE = 0.000001
# Volatility or drawdown below this threshold is reported as zero.
_RISK_EPSILON = 1e-8


def crossover_outcomes(
    spark: SparkSession, data_dir: str, outcome_seconds: int = 30
) -> DataFrame:
    """Backtest 5- and 15-second moving average crossovers against subsequent prices."""
    return detect_crossovers(
        get_traded_bars(read_table(spark, data_dir, "stored_bars")), outcome_seconds
    )


def detect_crossovers(bars: DataFrame, outcome_seconds: int) -> DataFrame:
    """Return the traded bars where the 5-second SMA crosses the 15-second SMA within a day.

    ``later_price`` is the last price in the next ``outcome_seconds``, or null if there is none.
    """
    bars_with_sma = with_columns(
        explode_to_day_blocks(bars, look_back=14, look_ahead=outcome_seconds),
        sma_5=round_to_cents(f"avg(price) {trailing_window_sql(5)}"),
        sma_15=round_to_cents(f"avg(price) {trailing_window_sql(15)}"),
        later_price=f"last(price) {range_window_sql(1, outcome_seconds)}",
    )
    bars_with_direction = with_columns(
        bars_with_sma.filter(f"{IS_IN_OWN_BLOCK} AND sma_5 <> sma_15"),
        direction=crossover_direction("sma_5", "sma_15"),
    )
    return (
        with_columns(
            bars_with_direction, earlier=f"lag(direction) OVER ({DAY_BLOCK_WINDOW})"
        )
        .filter("direction <> earlier")
        .selectExpr(
            *BAR_KEY,
            "direction",
            "price",
            "sma_5",
            "sma_15",
            "later_price",
            "later_price / price AS price_ratio",
        )
    )


def price_and_volume_spikes(
    spark: SparkSession,
    data_dir: str,
    history_seconds: int = 15,
    min_history: int = 5,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag the seconds in which a symbol has a price breakout or a volume spike."""
    bars = get_traded_bars(read_table(spark, data_dir, "stored_bars"))
    return detect_spikes(bars, history_seconds, min_history, deviations)


def detect_spikes(
    bars: DataFrame, history_seconds: int, min_history: int, deviations: float
) -> DataFrame:
    """Return the traded bars whose price or volume is an outlier against their lookback window.

    The window must contain at least ``min_history`` bars. A price is an outlier if it is more than
    ``deviations`` standard deviations from the window mean; a volume, if it exceeds the window sum.
    """
    lookback_window = range_window_sql(-history_seconds, -1)
    bars_with_stats = with_columns(
        explode_to_day_blocks(bars, look_back=history_seconds),
        history_count=f"count(*) {lookback_window}",
        history_mean=f"avg(price) {lookback_window}",
        history_size=f"sum(size_per_sec) {lookback_window}",
        band=f"{deviations} * stddev_pop(price) {lookback_window} + {_BAND_TOLERANCE}",
    ).filter(f"{IS_IN_OWN_BLOCK} AND history_count >= {min_history}")
    breakout_expr = first_match(
        above="price - history_mean > band",
        below="history_mean - price > band",
        none="true",
    )
    return bars_with_stats.selectExpr(
        *BAR_KEY,
        "price",
        "size_per_sec",
        "history_count",
        "history_mean",
        "history_size",
        f"{breakout_expr} AS price_break",
        "size_per_sec > history_size AS size_spike",
    ).filter("price_break <> 'none' OR size_spike")


def volatility_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's daily volatility and maximum drawdown."""
    return compute_daily_risk(
        get_traded_bars(read_table(spark, data_dir, "stored_bars"))
    )


def compute_daily_risk(bars: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and day.

    Volatility is the square root of the sum of squared log returns. ``trough_time`` is when the
    maximum drawdown was first reached, and ``peak_price`` is the preceding high.
    """
    returns = with_columns(
        bars,
        log_return=f"ln(price / lag(price) OVER ({SYMBOL_DAY_WINDOW}))",
        peak=f"max(price) OVER ({SYMBOL_DAY_WINDOW} ROWS UNBOUNDED PRECEDING)",
    )
    drawdowns = with_columns(
        returns,
        drawdown="1 - price / peak",
        deepest=f"max(1 - price / peak) OVER ({SYMBOL_DAY_PARTITION})",
    )
    trough_time_expr = f"IF(deepest - drawdown <= {EPSILON}, start_time, NULL)"
    return drawdowns.groupBy(*SYMBOL_DAY_KEY).agg(
        *alias_columns(
            bar_count="count(*)",
            volatility=zero_below(
                "sqrt(coalesce(sum(log_return * log_return), 0))", _RISK_EPSILON
            ),
            max_drawdown=zero_below("max(drawdown)", _RISK_EPSILON),
            trough_time=f"min({trough_time_expr})",
            peak_price=f"min_by(peak, {trough_time_expr})",
        )
    )
