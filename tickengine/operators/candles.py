"""OHLC candle aggregates, with traded size and volume-weighted average price (VWAP)."""

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def candle_agg_exprs(sort_key: str, size: str = "size") -> dict[str, str]:
    """Return candle aggregate expressions for rows with a ``price`` and a positive ``size``."""
    return {
        "open_price": f"min_by(price, {sort_key})",
        "high_price": "max(price)",
        "low_price": "min(price)",
        "close_price": f"max_by(price, {sort_key})",
        "traded_size": f"sum({size})",
        "turnover": f"sum(price * {size})",
        "vwap": f"sum(price * {size}) / sum({size})",
    }
