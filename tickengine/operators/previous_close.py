"""Previous closing prices and the daily price changes computed from them."""

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns
from tickengine.functions.prices import (
    DEFAULT_YESTERDAY_PRICE,
    percent_change,
    round_to_cents,
)
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY
from tickengine.operators.latest import get_latest_per_key


def get_previous_closes(reference_prices: DataFrame) -> DataFrame:
    """Return the most recently loaded non-null ``yesterday_price`` per symbol and day."""
    non_null_prices = reference_prices.filter("yesterday_price IS NOT NULL")
    return get_latest_per_key(
        non_null_prices, SYMBOL_DAY_KEY, "price_id", ["yesterday_price"]
    )


def with_price_change(df: DataFrame, price_col: str) -> DataFrame:
    """Add the percent change of ``price_col`` from ``yesterday_price`` (or the default if null)."""
    previous_close = f"coalesce(yesterday_price, {DEFAULT_YESTERDAY_PRICE})"
    change = round_to_cents(percent_change(price_col, previous_close))
    return with_columns(
        df,
        yesterday_price=previous_close,
        used_default="yesterday_price IS NULL",
        price_change_percentage=f"IF({price_col} IS NULL, NULL, {change})",
    )
