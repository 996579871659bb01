"""Test that blockwise running aggregates match window functions regardless of block boundaries."""

from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.rows import at, create_df
from tickengine.functions.columns import with_columns
from tickengine.operators.running import (
    SAMPLE_EVERY_CONF,
    WindowFrame,
    RunningAggregate,
    with_running_aggregates,
)
from tickengine.session import temporary_conf

WINDOW_FRAMES = {
    WindowFrame.BEFORE: "UNBOUNDED PRECEDING AND 1 PRECEDING",
    WindowFrame.SO_FAR: "UNBOUNDED PRECEDING AND CURRENT ROW",
    WindowFrame.FROM_HERE: "CURRENT ROW AND UNBOUNDED FOLLOWING",
    WindowFrame.WHOLE: "UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share one key and about half share one timestamp."""
    rng = Random(5)
    rows = [
        (
            rng.choice(["hot", f"cold {rng.randrange(30)}"]),
            at(rng.choice([0, rng.random()])),
            row_id,
            rng.choice([None, rng.randrange(-50, 50)]),
        )
        for row_id in range(2000)
    ]
    return create_df(
        spark, "key string, instant timestamp, id bigint, value bigint", rows
    )


@pytest.mark.parametrize(
    ("keys", "sample_every"), [(["key"], 1), ([], 7), (["key"], 10**9)]
)
def test_running_aggregates_match_window_functions(spark, skewed, keys, sample_every):
    aggs = {
        f"{function}_{frame.name}": RunningAggregate(function, "value", frame)
        for function in ("sum", "min", "max")
        for frame in WindowFrame
    }
    window = f"{'PARTITION BY key' if keys else ''} ORDER BY instant, id ROWS BETWEEN"
    exprs = {
        name: f"{agg.function}(value) OVER ({window} {WINDOW_FRAMES[agg.reach]})"
        for name, agg in aggs.items()
    }
    with temporary_conf(spark, {SAMPLE_EVERY_CONF: str(sample_every)}):
        assert_rows_equal(
            with_running_aggregates(skewed, keys, ["instant", "id"], aggs),
            with_columns(skewed, **exprs),
        )


def test_hot_key_is_distributed_across_partitions(spark, skewed):
    conf = {
        SAMPLE_EVERY_CONF: "1",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_conf(spark, conf):
        result_df = with_running_aggregates(
            skewed, ["key"], ["instant", "id"], {"number": RunningAggregate("sum", "1")}
        )
        partition_counts_df = (
            with_columns(result_df, task="spark_partition_id()")
            .groupBy("task")
            .agg({"number": "count"})
        )
        assert (
            max(row_count for _, row_count in partition_counts_df.collect())
            < 0.25 * 2000
        )
