"""SQL expressions for dates and times in the market time zone.

The market uses Asia/Taipei time, which is UTC+8 all year. All expressions use epoch arithmetic,
so they are cheap per row and independent of the session time zone.
"""

MARKET_ZONE = "+08:00"
UTC_OFFSET_SECONDS = 8 * 3600
MICROS_PER_SECOND = 1_000_000
MINUTE = 60
DAY = 86_400


def day_number(epoch_second: str) -> str:
    """Convert epoch seconds to days since 1970-01-01 in the market time zone."""
    return f"int(floor(({epoch_second} + {UTC_OFFSET_SECONDS}) / {DAY}))"


def market_date(instant: str) -> str:
    """Convert a timestamp to a date in the market time zone."""
    return f"date_from_unix_date({day_number(f'unix_seconds({instant})')})"


def period_start(instant: str, seconds: int | str) -> str:
    """Truncate a timestamp to the start of its tumbling window, aligned to local midnight."""
    epoch_second = f"unix_seconds({instant})"
    return f"timestamp_seconds({epoch_second} - pmod({epoch_second} + {UTC_OFFSET_SECONDS}, {seconds}))"


def plus_seconds(instant: str, seconds: int | str) -> str:
    """Add whole seconds to a timestamp."""
    return (
        f"timestamp_micros(unix_micros({instant}) + ({seconds}) * {MICROS_PER_SECOND}L)"
    )


def micros_between(start: str, end: str) -> str:
    """Compute the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def more_than_seconds_apart(start: str, end: str, seconds: int) -> str:
    """Check whether ``end`` is more than ``seconds`` after ``start``."""
    return f"{micros_between(start, end)} > {seconds * MICROS_PER_SECOND}"


def format_local_datetime(instant: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in market time, truncated to the second."""
    local_seconds = f"unix_seconds({instant}) + {UTC_OFFSET_SECONDS}"
    return f"string(timestampadd(SECOND, {local_seconds}, TIMESTAMP_NTZ '1970-01-01 00:00:00'))"


def rounded_local_text(instant: str) -> str:
    """Format like ``format_local_datetime``, but round half up like a database DATETIME column."""
    return format_local_datetime(
        f"timestamp_micros(unix_micros({instant}) + {MICROS_PER_SECOND // 2})"
    )


def format_local_time(instant: str) -> str:
    """Format a timestamp as ``HH:mm:ss`` in market time."""
    return f"right({format_local_datetime(instant)}, 8)"


def daily_table_name(prefix: str, date: str) -> str:
    """Build the daily table name for a date, using the suffix ``unknown`` for null dates."""
    return f"concat('{prefix}', coalesce(replace(string({date}), '-', '_'), 'unknown'))"
