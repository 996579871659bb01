"""SQL expressions for price calculations."""

# Fallback for symbols with no recorded previous close.
DEFAULT_YESTERDAY_PRICE = "200D"

# Returns, standard deviations and coefficients below this are treated as floating-point error.
EPSILON = 1e-9


def round_to_cents(value: str) -> str:
    """Round to two decimal places, with ties rounded away from zero.

    Rounding to eight decimals first removes floating-point error, so half-cent values round
    consistently regardless of Spark's summation order. Spark's ``round`` uses decimal objects and
    is slow, so it is applied only to the few values that are close to a half cent.
    """
    cents = f"({value}) * 100"
    use_fast_path = f"abs({cents} - rint({cents})) < 0.499D AND abs({cents}) < 1e12"
    return f"IF({use_fast_path}, rint({cents}) / 100 + 0D, round(round({value}, 8), 2))"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Compute ``numerator / denominator``, or 0 if the denominator is 0."""
    return f"IF({denominator} = 0, 0D, {numerator} / {denominator})"


def percent_change(price: str, base: str) -> str:
    """Compute the unrounded percent change from ``base`` to ``price``; 0 for a null or 0 base."""
    return f"IF({base} <> 0, 100 * ({price} - {base}) / {base}, 0D)"


def zero_below(value: str, tolerance: float) -> str:
    """Replace ``value`` with 0 if its magnitude is below the floating-point ``tolerance``."""
    return f"IF(abs({value}) < {tolerance}D, 0D, {value})"


def crossover_direction(fast: str, slow: str) -> str:
    """Return 'up' if the fast average is above the slow one, 'down' if below, otherwise null."""
    return f"CASE WHEN {fast} > {slow} THEN 'up' WHEN {fast} < {slow} THEN 'down' END"
