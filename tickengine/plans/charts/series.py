"""Per-symbol chart series of prices, moving averages and sizes."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import (
    format_local_time,
    market_date,
    plus_seconds,
)
from tickengine.operators.averages import ma_type
from tickengine.operators.bars import BAR_KEY, get_latest_bars
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY, SYMBOL_DAY_WINDOW
from tickengine.operators.latest import get_latest_per_key
from tickengine.operators.messages import IS_DECODED, decode_averages, decode_bars
from tickengine.schemas import AVERAGE_TYPE, BAR_TYPE
from tickengine.sources.tables import read_repartitioned, read_table

_PLOTTED_COLUMNS = ["vwap_price_per_sec", "size_per_sec"]


def chart_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each symbol's price, 5-second SMA and volume series from the bar and average topics."""
    return build_chart_points(
        read_repartitioned(spark, data_dir, "bar_messages"),
        read_repartitioned(spark, data_dir, "ma_messages"),
    )


def build_chart_points(
    bar_messages: DataFrame, average_messages: DataFrame
) -> DataFrame:
    """Join each bar to the 5-second average ending with it and number each symbol's points from 1.

    The join is on symbol and time rather than position, so a lost message does not misalign the
    series. Messages for the same symbol and second are deduplicated, keeping the latest.
    """
    bars = decode_bars(bar_messages, ["type", *_PLOTTED_COLUMNS]).filter(
        f"{IS_DECODED} AND type = '{BAR_TYPE}'"
    )
    decoded = decode_averages(
        average_messages, ["type", "ma_type", "sma_value"], "end_time"
    )
    averages = with_columns(
        decoded.filter(
            f"{IS_DECODED} AND type = '{AVERAGE_TYPE}' AND ma_type = '{ma_type(5)}'"
        ),
        start_time=plus_seconds("end_time", -1),
    )
    points = get_latest_per_key(bars, BAR_KEY, "record_id", _PLOTTED_COLUMNS).join(
        get_latest_per_key(averages, BAR_KEY, "record_id", ["sma_value"]),
        list(BAR_KEY),
        "left",
    )
    return _with_point_number(points).selectExpr(
        *BAR_KEY,
        "point_no",
        f"{format_local_time('start_time')} AS time_label",
        "vwap_price_per_sec AS price",
        "sma_value AS sma_5",
        "size_per_sec AS volume",
    )


def series_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect stored bars into arrays per symbol and day, so a chart can load them in one read."""
    return build_daily_series(
        get_latest_bars(read_table(spark, data_dir, "stored_bars"), _PLOTTED_COLUMNS)
    )


def build_daily_series(bars: DataFrame) -> DataFrame:
    """Build aligned arrays of time labels, prices and sizes per symbol and day; nulls become 0.

    ``bars`` must have one row per symbol and second, which limits each array to 86,400 elements.
    """
    point_struct = (
        "struct(start_time, coalesce(vwap_price_per_sec, 0) AS price, "
        "coalesce(size_per_sec, 0) AS size)"
    )
    daily_points = bars.groupBy(
        "symbol", *alias_columns(trade_date=market_date("start_time"))
    ).agg(*alias_columns(points=f"sort_array(collect_list({point_struct}))"))
    return daily_points.selectExpr(
        "symbol",
        "trade_date",
        "bigint(size(points)) AS point_count",
        "element_at(points, 1).start_time AS first_start",
        "element_at(points, -1).start_time AS last_start",
        f"transform(points.start_time, instant -> {format_local_time('instant')}) AS time_labels",
        "points.price AS prices",
        "points.size AS sizes",
    )


def _with_point_number(points: DataFrame) -> DataFrame:
    """Add ``point_no``: the row number per symbol and day, offset by earlier days' point counts."""
    with_date = with_columns(
        points, trade_date=f"coalesce({market_date('start_time')}, DATE '1970-01-01')"
    )
    numbered = with_columns(with_date, place=f"row_number() OVER ({SYMBOL_DAY_WINDOW})")
    # Referencing every column and using a non-nullable date gives both sides of the join the same
    # input plan. Spark then reuses the shuffle exchange instead of decoding the topics twice.
    max_row_number = f"max(struct(place, {', '.join(points.columns)})).place"
    daily_counts = numbered.groupBy(*SYMBOL_DAY_KEY).agg(
        *alias_columns(size=max_row_number)
    )
    offset_expr = (
        "sum(size) OVER (PARTITION BY symbol ORDER BY trade_date) - size AS earlier"
    )
    joined = numbered.join(
        daily_counts.selectExpr(*SYMBOL_DAY_KEY, offset_expr), list(SYMBOL_DAY_KEY)
    )
    return with_columns(joined, point_no="earlier + place")
