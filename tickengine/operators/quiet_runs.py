"""Stateful tracking of quiet runs: consecutive seconds in which a symbol has bars but no trades."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_RUN_COLUMNS = {
    "symbol": "string",
    "first_second": "long",
    "seconds": "long",
    "resumed": "boolean",
}
_RETRACTED_RUN = (0, False)

Interval = tuple[int, int]


def track_quiet_runs(bars: DataFrame, min_seconds: int) -> DataFrame:
    """Emit each new or changed run of at least ``min_seconds``, for update output mode.

    ``bars`` is a watermarked stream of ``symbol``, ``epoch_second`` and ``is_real``. If a delayed
    trade shortens a run below the minimum, it is retracted by re-emitting it with ``seconds`` = 0.
    Each symbol's state holds the intervals covered by its bars and the seconds with real ticks,
    back to the watermark.
    """
    return bars.groupBy("symbol").applyInPandasWithState(
        partial(_update_symbol_state, min_seconds=min_seconds),
        ", ".join(map(" ".join, _RUN_COLUMNS.items())),
        "starts array<long>, ends array<long>, real array<long>",
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )


def _update_symbol_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, min_seconds: int
) -> Iterator[pd.DataFrame]:
    starts, ends, real_seconds = state.get if state.exists else ([], [], [])
    intervals = list(zip(starts, ends, strict=True))
    old_runs = _find_long_runs(intervals, real_seconds, min_seconds)
    for bars in filter(len, batches):
        intervals = _merge_intervals(
            [*intervals, *((ts, ts + 1) for ts in bars["epoch_second"].tolist())]
        )
        real_seconds = sorted(
            {*real_seconds, *bars["epoch_second"][bars["is_real"]].tolist()}
        )
    new_runs = dict.fromkeys(old_runs, _RETRACTED_RUN) | _find_long_runs(
        intervals, real_seconds, min_seconds
    )
    _prune_and_save_state(state, intervals, real_seconds)
    if updates := [
        (*key, start, *run)
        for start, run in new_runs.items()
        if old_runs.get(start) != run
    ]:
        yield pd.DataFrame(updates, columns=list(_RUN_COLUMNS))


def _merge_intervals(intervals: Iterable[Interval]) -> list[Interval]:
    merged: list[Interval] = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_long_runs(
    intervals: list[Interval], real_seconds: list[int], min_seconds: int
) -> dict[int, tuple]:
    """Map the start of each run of at least ``min_seconds`` to ``(length, trading resumed)``."""
    runs = {}
    for start, end in intervals:
        for run_end in [
            *real_seconds[
                bisect_left(real_seconds, start) : bisect_left(real_seconds, end)
            ],
            end,
        ]:
            if run_end - start >= min_seconds:
                runs[start] = run_end - start, run_end < end
            start = run_end + 1
    return runs


def _prune_and_save_state(
    state: GroupState, intervals: list[Interval], real_seconds: list[int]
) -> None:
    """Save only the state that bars at or after the watermark could still affect."""
    watermark_second = state.getCurrentWatermarkMs() // 1000
    num_finalized = bisect_left(real_seconds, watermark_second)
    intervals = [
        (max(start, real_seconds[num_finalized - 1]) if num_finalized else start, end)
        for start, end in intervals
        if end >= watermark_second
    ]
    if not intervals:
        state.remove()
        return
    starts, ends = map(list, zip(*intervals, strict=True))
    state.update((starts, ends, real_seconds[max(num_finalized - 1, 0) :]))
    state.setTimeoutTimestamp(1000 * (ends[-1] + 1))
