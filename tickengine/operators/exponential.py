"""Exponential moving averages, a recurrence that window functions cannot express."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickengine.operators.day_blocks import SYMBOL_DAY_WINDOW


def with_ema(bars: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Number each symbol's traded bars per day and add one ``ema_<n>`` per span of n bars."""
    numbered = bars.selectExpr(
        "*", f"bigint(row_number() OVER ({SYMBOL_DAY_WINDOW})) AS bar_no"
    )
    sorted_bars = numbered.sortWithinPartitions("symbol", "trade_date", "start_time")
    ema_fields = ", ".join(f"ema_{span} double" for span in spans)
    return sorted_bars.select("symbol", "start_time", "bar_no", "price").mapInArrow(
        partial(_compute_ema_batches, spans=spans),
        f"symbol string, start_time timestamp, bar_no bigint, price double, {ema_fields}",
    )


def _compute_ema_batches(
    batches: Iterator[pa.RecordBatch], spans: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Compute EMAs for every series in each batch, carrying state across batch boundaries."""
    last_ema = dict.fromkeys(spans, np.nan)
    for batch in batches:
        prices = batch["price"].to_numpy()
        series_ids = np.cumsum(np.r_[False, batch["bar_no"].to_numpy() == 1])
        for span in spans:
            seeded_prices = pd.Series(np.r_[last_ema[span], prices])
            ema = (
                seeded_prices.groupby(series_ids)
                .ewm(span=span, adjust=False)
                .mean()
                .to_numpy()
            )
            last_ema[span] = ema[-1]
            batch = batch.append_column(f"ema_{span}", pa.array(ema[1:]))
        yield batch
