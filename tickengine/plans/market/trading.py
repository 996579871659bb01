"""Trade analytics: daily summaries, VWAP, order flow, volume profiles and as-of averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import MINUTE, period_start
from tickengine.operators.asof import asof_join_max
from tickengine.operators.averages import ma_type
from tickengine.operators.candles import OHLC_COLUMNS, candle_agg_exprs
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY
from tickengine.operators.messages import IS_DECODED, decode_averages
from tickengine.operators.previous_close import get_previous_closes, with_price_change
from tickengine.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tickengine.operators.ticks import (
    HAS_VALID_QUOTE,
    SPREAD_BPS,
    tick_sort_key_expr,
    filter_trades,
)
from tickengine.sources.scratch import materialize
from tickengine.sources.tables import read_repartitioned, read_table

_TRADE_COLUMNS = ["tick_id", "symbol", "tick_time", "price"]


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-of-day report with each symbol's candle, turnover and price change."""
    trades = filter_trades(read_table(spark, data_dir, "ticks"))
    return build_daily_candles(trades, read_table(spark, data_dir, "reference_prices"))


def build_daily_candles(trades: DataFrame, reference_prices: DataFrame) -> DataFrame:
    """Build one candle per symbol and day, with its share of market turnover and price change."""
    agg_exprs = alias_columns(
        **candle_agg_exprs(tick_sort_key_expr("tick_id")), trade_count="count(*)"
    )
    candles = materialize(trades.groupBy(*SYMBOL_DAY_KEY).agg(*agg_exprs), "candles")
    # Safe to broadcast: there is only one row per day.
    market_turnover = F.broadcast(
        candles.groupBy("trade_date").agg(*alias_columns(market="sum(turnover)"))
    )
    enriched_candles = candles.join(market_turnover, "trade_date").join(
        get_previous_closes(reference_prices), list(SYMBOL_DAY_KEY), "left"
    )
    return with_price_change(enriched_candles, "close_price").selectExpr(
        *SYMBOL_DAY_KEY,
        *OHLC_COLUMNS,
        "trade_count",
        "traded_size",
        "turnover",
        "vwap",
        "turnover / market AS turnover_share",
        "yesterday_price",
        "price_change_percentage",
    )


def running_day_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day's running VWAP, volume, high and low at each trade to benchmark its price."""
    return compute_intraday_running_totals(
        filter_trades(read_table(spark, data_dir, "ticks"))
    )


def compute_intraday_running_totals(trades: DataFrame) -> DataFrame:
    """Compute running totals per symbol and day, up to and including each ``tick_id``."""
    running_totals = with_running_aggregates(
        trades.select(*_TRADE_COLUMNS, "trade_date", "size").distinct(),
        keys=SYMBOL_DAY_KEY,
        order=["tick_time", "tick_id"],
        totals={
            "trade_no": RunningAggregate("sum", "1"),
            "day_size": RunningAggregate("sum", "size"),
            "turnover": RunningAggregate("sum", "price * size"),
            "day_high": RunningAggregate("max", "price"),
            "day_low": RunningAggregate("min", "price"),
        },
        sample_from=trades,
    )
    return running_totals.selectExpr(
        *_TRADE_COLUMNS,
        "trade_no",
        "day_size",
        "turnover / day_size AS day_vwap",
        "day_high",
        "day_low",
    )


def spread_and_order_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's bid-ask spread and order flow imbalance."""
    return compute_order_flow(filter_trades(read_table(spark, data_dir, "ticks")))


def compute_order_flow(trades: DataFrame) -> DataFrame:
    """Compute mean spread and volume bought at the ask or sold at the bid per symbol and minute."""
    minute_stats = trades.groupBy(
        "symbol", *alias_columns(minute_start=period_start("tick_time", MINUTE))
    ).agg(
        *alias_columns(
            trade_count="count(*)",
            quoted_count=f"count_if({HAS_VALID_QUOTE})",
            mean_spread_bps=f"avg({SPREAD_BPS})",
            buy_size=f"sum(IF({HAS_VALID_QUOTE} AND price >= ask, size, 0))",
            sell_size=f"sum(IF({HAS_VALID_QUOTE} AND price <= bid, size, 0))",
            traded_size="sum(size)",
        )
    )
    return with_columns(
        minute_stats,
        other_size="traded_size - buy_size - sell_size",
        imbalance="try_divide(buy_size - sell_size, buy_size + sell_size)",
    ).drop("traded_size")


def volume_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's daily volume profile to show its most traded price levels."""
    return compute_volume_profile(filter_trades(read_table(spark, data_dir, "ticks")))


def compute_volume_profile(trades: DataFrame) -> DataFrame:
    """Aggregate volume by symbol, day and price.

    ``is_peak`` marks the price with the highest volume. Ties are broken by the lowest price.
    """
    agg_exprs = alias_columns(trade_count="count(*)", traded_size="sum(size)")
    profile = with_running_aggregates(
        trades.groupBy(*SYMBOL_DAY_KEY, "price").agg(*agg_exprs),
        keys=SYMBOL_DAY_KEY,
        order=["price"],
        totals={
            "cumulative_size": RunningAggregate("sum", "traded_size"),
            "day_size": RunningAggregate("sum", "traded_size", WindowFrame.WHOLE),
            "peak": RunningAggregate(
                "min", "struct(-traded_size AS rank, price)", WindowFrame.WHOLE
            ),
        },
        sample_from=trades,
    )
    return profile.selectExpr(
        *SYMBOL_DAY_KEY,
        "price",
        "trade_count",
        "traded_size",
        "traded_size / day_size AS size_share",
        "cumulative_size",
        "price = peak.price AS is_peak",
    )


def trades_asof_average(
    spark: SparkSession, data_dir: str, max_age_seconds: int = MINUTE
) -> DataFrame:
    """Match each trade with the latest 5-second moving average available at trade time."""
    trades = filter_trades(read_table(spark, data_dir, "ticks"))
    return join_averages_asof(
        trades, read_repartitioned(spark, data_dir, "ma_messages"), max_age_seconds
    )


def join_averages_asof(
    trades: DataFrame, messages: DataFrame, max_age_seconds: int
) -> DataFrame:
    """As-of join each ``tick_id`` to the latest average published within ``max_age_seconds``."""
    averages = (
        decode_averages(messages, ["ma_type", "sma_value"], "end_time")
        .filter(f"{IS_DECODED} AND ma_type = '{ma_type(5)}' AND sma_value > 0")
        .selectExpr(
            "symbol",
            "record_id AS id",
            "msg_time AS instant",
            "struct(end_time, record_id, sma_value) AS offer",
        )
    )
    events = trades.selectExpr(
        "symbol", "tick_id AS id", "tick_time AS instant", "price"
    )
    return asof_join_max(
        events, materialize(averages, "averages"), max_age_seconds
    ).selectExpr(
        "id AS tick_id",
        "symbol",
        "instant AS tick_time",
        "price",
        "best.record_id AS average_record_id",
        "best.end_time AS average_end",
        "best.sma_value",
        "price / best.sma_value AS price_ratio",
    )
