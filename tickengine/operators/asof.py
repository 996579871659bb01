"""As-of and interval matching without range joins.

A time range join causes row explosion for high-volume symbols. These operators instead union and
sort both sides, then find each row's match with running aggregates.
"""

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import period_start, plus_seconds
from tickengine.operators.running import (
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)

# Tie-break order for rows with the same timestamp.
_APPEARS, _EVENT, _EXPIRES = range(3)
_STARTS, _ENDS, _POINT = range(3)


def asof_join_max(
    events: DataFrame, offers: DataFrame, max_age_seconds: int
) -> DataFrame:
    """Return each distinct event with the maximum ``offer`` in its lookback window as ``best``.

    Both sides have ``symbol``, ``id`` and ``instant``. Time is split into buckets of
    ``max_age_seconds``. An offer that is active at an event either appeared earlier in the event's
    bucket or expires later in it, so one forward and one backward scan find the maximum.
    """
    expiry = plus_seconds("instant", max_age_seconds)
    stack_expr = (
        f"stack(2, {_APPEARS}, instant, {_EXPIRES}, {expiry}) AS (kind, instant)"
    )
    offer_changes = offers.selectExpr("symbol", "id", "offer", stack_expr)

    def build_timeline(df: DataFrame) -> DataFrame:
        combined = with_columns(df, kind=str(_EVENT)).unionByName(
            offer_changes, allowMissingColumns=True
        )
        return with_columns(combined, span=period_start("instant", max_age_seconds))

    scanned = with_running_aggregates(
        build_timeline(events.distinct()),
        keys=["symbol", "span"],
        order=["instant", "kind", "id"],
        totals={
            "appeared": RunningAggregate(
                "max", f"IF(kind = {_APPEARS}, offer, NULL)", WindowFrame.SO_FAR
            ),
            "unexpired": RunningAggregate(
                "max", f"IF(kind = {_EXPIRES}, offer, NULL)", WindowFrame.FROM_HERE
            ),
        },
        sample_from=build_timeline(events),
    )
    matched = scanned.filter(f"kind = {_EVENT}")
    return matched.selectExpr(*events.columns, "greatest(appeared, unexpired) AS best")


def first_and_last_in_window(windows: DataFrame, points: DataFrame) -> DataFrame:
    """Return the ``first_inside`` and ``last_inside`` point per window ``id``, matched by symbol.

    Windows include ``start_time`` and exclude ``end_time``; each point has an ``instant``.
    The cost is independent of window length.
    """
    stack_expr = (
        f"stack(2, {_STARTS}, start_time, {_ENDS}, end_time) AS (kind, instant)"
    )
    boundaries = windows.selectExpr("symbol", "id", stack_expr)
    tagged_points = points.selectExpr("symbol", "instant", f"{_POINT} AS kind")
    point_time = f"IF(kind = {_POINT}, instant, NULL)"
    scanned = with_running_aggregates(
        boundaries.unionByName(tagged_points.distinct(), allowMissingColumns=True),
        keys=["symbol"],
        order=["instant", "kind", "id"],
        totals={
            "next_point": RunningAggregate("min", point_time, WindowFrame.FROM_HERE),
            "previous_point": RunningAggregate("max", point_time, WindowFrame.SO_FAR),
        },
        sample_from=boundaries.unionByName(tagged_points, allowMissingColumns=True),
    )
    nearest_point_aggs = alias_columns(
        first="min_by(next_point, kind)", last="max_by(previous_point, kind)"
    )
    return (
        scanned.filter(f"kind <> {_POINT}")
        .groupBy("id")
        .agg(*nearest_point_aggs)
        .filter("first <= last")
        .selectExpr("id", "first AS first_inside", "last AS last_inside")
    )
