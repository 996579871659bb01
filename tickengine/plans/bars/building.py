"""Build bars at multiple resolutions from ticks or finer-grained bars."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import DAY, MINUTE, period_start, plus_seconds
from tickengine.functions.prices import round_to_cents
from tickengine.operators.averages import HORIZONS
from tickengine.operators.bars import aggregate_ticks_to_bars, get_traded_bars
from tickengine.operators.candles import OHLC_COLUMNS, candle_agg_exprs
from tickengine.operators.day_blocks import (
    IS_IN_OWN_BLOCK,
    SYMBOL_DAY_WINDOW,
    explode_to_day_blocks,
    trailing_window_sql,
)
from tickengine.operators.ticks import (
    tick_sort_key_expr,
    filter_trades,
    filter_valid_ticks,
)
from tickengine.sources.scratch import resolve_output_folder
from tickengine.sources.tables import read_table, write_table

# Durations in seconds; each must be a multiple of the first.
ROLLUP_RESOLUTIONS = {"15s": 15, "1m": MINUTE, "5m": 5 * MINUTE, "1d": DAY}


def second_bars(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bar_seconds: int = 1,
) -> DataFrame:
    """Aggregate the full tick archive into bars of ``bar_seconds`` and write them in time order.

    This is the batch equivalent of the streaming bars, and also counts late and duplicate ticks.
    """
    ticks = filter_valid_ticks(read_table(spark, data_dir, "ticks"))
    bars = aggregate_ticks_to_bars(ticks, "tick_id", bar_seconds).orderBy(
        "start_time", "symbol"
    )
    return write_table(bars, f"{resolve_output_folder(spark, output_dir)}/bars")


def minute_candles(
    spark: SparkSession, data_dir: str, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build one-minute candles from trades, with moving averages over ``horizons`` minutes."""
    return build_candles_with_sma(
        filter_trades(read_table(spark, data_dir, "ticks")), horizons
    )


def build_candles_with_sma(
    trades: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Build a candle per symbol and traded minute; ``sma_<n>`` is the mean VWAP over n minutes."""
    candles = trades.groupBy(
        "symbol", *alias_columns(minute_start=period_start("tick_time", MINUTE))
    ).agg(
        *alias_columns(
            **candle_agg_exprs(tick_sort_key_expr("tick_id")), trade_count="count(*)"
        )
    )
    blocks = explode_to_day_blocks(
        candles, look_back=max(horizons) * MINUTE - 1, time="minute_start"
    )
    sma_exprs = {
        f"sma_{n}": round_to_cents(f"avg(vwap) {trailing_window_sql(n * MINUTE)}")
        for n in horizons
    }
    metric_cols = [*OHLC_COLUMNS, "vwap", "traded_size", "trade_count", *sma_exprs]
    return (
        with_columns(blocks, **sma_exprs)
        .filter(IS_IN_OWN_BLOCK)
        .select("symbol", "minute_start", *metric_cols)
    )


def bar_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 15-second to daily rollups of stored bars for zoomed-out charts and long retention."""
    rollups = roll_up_candles(
        get_traded_bars(read_table(spark, data_dir, "stored_bars"))
    )
    return write_table(
        rollups, f"{resolve_output_folder(spark, output_dir)}/rollups", ["resolution"]
    )


def roll_up_candles(bars: DataFrame) -> DataFrame:
    """Aggregate traded ``bars`` into one candle per resolution, symbol and non-empty period.

    Coarser candles are merged from the finest resolution, so the bars are aggregated only once.
    """
    base_period = period_start("start_time", min(ROLLUP_RESOLUTIONS.values()))
    base_candles = bars.groupBy("symbol", *alias_columns(part_start=base_period)).agg(
        *alias_columns(
            **candle_agg_exprs("start_time", size="size_per_sec"), bar_count="count(*)"
        )
    )
    period_structs = ", ".join(
        f"struct('{name}' AS resolution, {period_start('part_start', seconds)} AS period_start)"
        for name, seconds in ROLLUP_RESOLUTIONS.items()
    )
    return (
        base_candles.selectExpr("*", f"inline(array({period_structs}))")
        .groupBy("resolution", "symbol", "period_start")
        .agg(
            *alias_columns(
                open_price="min_by(open_price, part_start)",
                high_price="max(high_price)",
                low_price="min(low_price)",
                close_price="max_by(close_price, part_start)",
                vwap="sum(turnover) / sum(traded_size)",
                traded_size="sum(traded_size)",
                bar_count="sum(bar_count)",
            )
        )
    )


def carry_forward_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill prices over quiet and missing seconds to avoid a 0 price and a -100% change."""
    return forward_fill_bars(
        get_traded_bars(read_table(spark, data_dir, "stored_bars"))
    )


def forward_fill_bars(bars: DataFrame) -> DataFrame:
    """Forward-fill to one row per second from each symbol's first to last traded bar of the day.

    ``stale_seconds`` is the age of the price.
    """
    next_start = f"lead(start_time) OVER ({SYMBOL_DAY_WINDOW})"
    return (
        with_columns(
            bars,
            lasts=f"coalesce(unix_seconds({next_start}) - unix_seconds(start_time), 1)",
        )
        .selectExpr("*", "explode(sequence(0, lasts - 1)) AS stale_seconds")
        .selectExpr(
            "symbol",
            f"{plus_seconds('start_time', 'stale_seconds')} AS start_time",
            "price",
            "price_change_percentage",
            "stale_seconds",
            "IF(stale_seconds = 0, size_per_sec, 0) AS size_per_sec",
        )
    )
