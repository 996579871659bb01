"""Time windows over a symbol's bars without putting its whole history in one task.

The history is partitioned by market day. Bars near midnight are replicated into the adjacent day,
so a window that crosses midnight is complete in its row's own partition.
"""

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns
from tickengine.functions.market_time import day_number

DAY_BLOCK_WINDOW = "PARTITION BY symbol, day_block ORDER BY epoch_second"
IS_IN_OWN_BLOCK = f"day_block = {day_number('epoch_second')}"

# For calculations that reset daily and need no rows from adjacent days.
SYMBOL_DAY_KEY = ("symbol", "trade_date")
SYMBOL_DAY_PARTITION = "PARTITION BY symbol, trade_date"
SYMBOL_DAY_WINDOW = f"{SYMBOL_DAY_PARTITION} ORDER BY start_time"


def explode_to_day_blocks(
    bars: DataFrame, look_back: int, look_ahead: int = 0, time: str = "start_time"
) -> DataFrame:
    """Add ``epoch_second`` and ``day_block``, replicating a bar to each day whose windows need it.

    ``bars`` must have at most one row per symbol and second. After the windows are computed,
    filter by ``IS_IN_OWN_BLOCK`` to drop the replicated rows.
    """
    first_day = day_number(f"epoch_second - {look_ahead}")
    last_day = day_number(f"epoch_second + {look_back}")
    with_epoch = with_columns(bars, epoch_second=f"unix_seconds({time})")
    return with_epoch.selectExpr(
        "*", f"explode(sequence({first_day}, {last_day})) AS day_block"
    )


def range_window_sql(start_offset: int, end_offset: int) -> str:
    """Build an OVER clause between two offsets in seconds; negative offsets precede the row."""
    return f"OVER ({DAY_BLOCK_WINDOW} RANGE BETWEEN {_frame_bound_sql(start_offset)} AND {_frame_bound_sql(end_offset)})"


def trailing_window_sql(seconds: int) -> str:
    """Build an OVER clause for the trailing ``seconds``, including the current row's second."""
    return range_window_sql(1 - seconds, 0)


def _frame_bound_sql(offset: int) -> str:
    if offset == 0:
        return "CURRENT ROW"
    return f"{abs(offset)} {'PRECEDING' if offset < 0 else 'FOLLOWING'}"
