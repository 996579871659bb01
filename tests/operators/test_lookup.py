"""Test that SkewAwareLookup matches a standard join, with or without broadcasting the lookup table."""

import pytest

from tests.compare import assert_rows_equal
from tests.rows import create_df
from tickengine.operators.lookup import BROADCAST_BYTES_CONF, SkewAwareLookup
from tickengine.session import temporary_conf


@pytest.fixture(scope="module")
def sides(spark):
    left_keys = ["hot"] * 4000 + [None] * 3000 + [f"cold {i}" for i in range(5000)]
    lookup_keys = ["hot", "hot", None, *(f"cold {i}" for i in range(0, 9000, 3))]
    return (
        create_df(spark, "id bigint, key string", enumerate(left_keys)),
        create_df(spark, "entry bigint, key string", enumerate(lookup_keys)),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_lookup_matches_standard_join(spark, sides, how, limit):
    left_df, lookup_df = sides
    with temporary_conf(spark, {BROADCAST_BYTES_CONF: str(limit)}):
        assert_rows_equal(
            SkewAwareLookup(lookup_df, ["key"]).join(left_df, how),
            left_df.join(lookup_df, "key", how),
        )


@pytest.mark.parametrize(("limit", "is_shuffled"), [(1000, True), (1 << 20, False)])
def test_broadcasts_entire_table_only_within_size_limit(
    spark, sides, capsys, limit, is_shuffled
):
    left_df, lookup_df = sides
    conf = {
        BROADCAST_BYTES_CONF: str(limit),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_conf(spark, conf):
        SkewAwareLookup(lookup_df, ["key"]).join(left_df).explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == is_shuffled
