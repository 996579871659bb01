"""Market-wide reports: top movers and market breadth."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, first_match, alias_columns
from tickengine.functions.market_time import MINUTE, period_start
from tickengine.operators.bars import get_traded_bars
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY, SYMBOL_DAY_PARTITION
from tickengine.sources.tables import read_table

_DIRECTION_CONDITIONS = {
    "up": "price_change_percentage > 0",
    "down": "price_change_percentage < 0",
    "flat": "price_change_percentage = 0",
    "unknown": "price_change_percentage IS NULL",
}


def top_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank each minute's biggest gainers and losers against their previous close."""
    return rank_top_movers(
        get_traded_bars(read_table(spark, data_dir, "stored_bars")), places
    )


def rank_top_movers(bars: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` gainers and losers per minute, by each symbol's last traded bar.

    Ties are broken by higher volume in that minute.
    """
    movers = with_columns(
        _get_last_bar_per_slot(bars, MINUTE).filter("price_change_percentage <> 0"),
        side="IF(price_change_percentage > 0, 'gainer', 'loser')",
    )
    # Spark pushes down the rank limit, so each task shuffles only its top rows.
    order_clause = "ORDER BY abs(price_change_percentage) DESC, lots DESC, symbol"
    return movers.selectExpr(
        "slot_start AS minute_start",
        "side",
        f"row_number() OVER (PARTITION BY slot_start, side {order_clause}) AS place",
        "symbol",
        "price",
        "price_change_percentage",
        "lots AS minute_size",
    ).filter(f"place <= {places}")


def market_breadth(
    spark: SparkSession, data_dir: str, slot_seconds: int = 15
) -> DataFrame:
    """Measure market breadth by counting symbols above, below and at their previous close."""
    return compute_breadth_per_slot(
        get_traded_bars(read_table(spark, data_dir, "stored_bars")), slot_seconds
    )


def compute_breadth_per_slot(bars: DataFrame, slot_seconds: int) -> DataFrame:
    """Count symbols by their last known direction that day, for each slot with a traded bar.

    To avoid forward-filling symbols into slots where they did not trade, only direction changes
    are counted. A running sum of these deltas over the day's few slots gives the totals.
    """
    directions = with_columns(
        _get_last_bar_per_slot(bars, slot_seconds),
        standing=first_match(**_DIRECTION_CONDITIONS),
    )
    delta_exprs = {
        name: f"count_if(standing = '{name}') - count_if(earlier = '{name}')"
        for name in _DIRECTION_CONDITIONS
    }
    slot_deltas = (
        with_columns(
            directions,
            earlier=f"lag(standing) OVER ({SYMBOL_DAY_PARTITION} ORDER BY slot_start)",
        )
        .groupBy("trade_date", "slot_start")
        .agg(
            *alias_columns(
                **delta_exprs, traded_symbols="count(*)", traded_size="sum(lots)"
            )
        )
    )
    running_window = "OVER (PARTITION BY trade_date ORDER BY slot_start)"
    count_exprs = {
        f"{name}_count": f"sum(`{name}`) {running_window}"
        for name in _DIRECTION_CONDITIONS
    }
    return slot_deltas.select(
        "slot_start", *alias_columns(**count_exprs), "traded_symbols", "traded_size"
    )


def _get_last_bar_per_slot(bars: DataFrame, slot_seconds: int) -> DataFrame:
    """Return the last price, last price change and total volume (``lots``) per symbol and slot."""
    return bars.groupBy(
        *SYMBOL_DAY_KEY,
        *alias_columns(slot_start=period_start("start_time", slot_seconds)),
    ).agg(
        *alias_columns(
            price="max_by(price, start_time)",
            price_change_percentage="max_by(price_change_percentage, start_time)",
            lots="sum(size_per_sec)",
        )
    )
