"""Test shard assignment against a recursive bucket-splitting reference."""

from collections import Counter
from random import Random

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import collect_dicts, create_documents_df, with_extra_columns
from tickengine.llm.jobs import sharded_documents
from tickengine.llm.sharding import assign_shards, build_shard_manifest, write_shards
from tickengine.operators.lookup import BROADCAST_BYTES_CONF
from tickengine.session import temporary_conf


def compute_reference_buckets(
    rows: list[dict], max_bytes: int, prefix: str = ""
) -> dict[int, int]:
    """Map document IDs to buckets, recursively splitting oversized buckets on the next hash bit."""
    if (
        len(rows) < 2
        or sum(len((row["text"] or "").encode()) for row in rows) <= max_bytes
    ):
        return {row["doc_id"]: int(f"1{prefix}", 2) for row in rows}
    buckets = {}
    for child_prefix in (f"{prefix}0", f"{prefix}1"):
        child_rows = [
            row
            for row in rows
            if f"{row['hash'] % 2**64:064b}".startswith(child_prefix)
        ]
        buckets |= compute_reference_buckets(child_rows, max_bytes, child_prefix)
    return buckets


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_only_oversized_buckets_are_split(spark, broadcast_bytes):
    rng = Random(1)
    texts = [
        None,
        "",
        "é" * 3000,
        *("é" * int(rng.paretovariate(1.5)) for _ in range(3000)),
    ]
    documents_df = create_documents_df(spark, texts).selectExpr(
        "*", "xxhash64(doc_id) AS hash"
    )
    with temporary_conf(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        rows = collect_dicts(assign_shards(documents_df, 2000))
    assert [row["text"] for row in rows] == texts
    assert {row["doc_id"]: row["bucket"] for row in rows} == compute_reference_buckets(
        rows, 2000
    )
    assert all(row["depth"] == row["bucket"].bit_length() - 1 for row in rows)
    assert len({row["depth"] for row in rows}) > 3


def test_bucket_at_size_limit_is_not_split(spark):
    documents_df = create_documents_df(spark, ["abcde"] * 20)
    assert_rows_equal(
        build_shard_manifest(assign_shards(documents_df, 100)), [("b1", 1, 0, 20, 100)]
    )
    assert build_shard_manifest(assign_shards(documents_df, 99)).count() == 2


def test_duplicate_and_null_keys_overflow_into_shards_within_size_limit(spark):
    ids = [*[7] * 100, *[None] * 50, *range(100, 250)]
    rows = collect_dicts(
        assign_shards(create_documents_df(spark, ["0123456789"] * 300, ids), 95)
    )
    assert Counter(row["doc_id"] for row in rows) == Counter(ids)
    assert max(Counter(row["shard"] for row in rows).values()) == 9


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    documents_df = with_extra_columns(
        create_documents_df(spark, map(str, range(200))), "shard", "size", "slot"
    )
    written_df = write_shards(documents_df, f"{tmp_path}/shards", 100)
    assert_rows_equal(
        written_df.drop("shard", "bucket", "depth", "n_bytes"),
        documents_df.drop("shard"),
    )
    manifest = collect_dicts(build_shard_manifest(written_df), "shard")
    partition_dirs = sorted(
        path.parent.name for path in tmp_path.glob("shards/*/*.parquet")
    )
    assert partition_dirs == [f"shard={row['shard']}" for row in manifest]
    assert max(row["n_bytes"] for row in manifest) <= 100


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(create_documents_df(spark, []), f"{tmp_path}/shards").collect()
        == []
    )


def test_every_document_is_assigned_to_a_shard(spark, sample_dir):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    sharded_df = sharded_documents(spark, sample_dir).select("doc_id", "n_bytes")
    assert_rows_equal(
        sharded_df, documents_df.selectExpr("doc_id", "octet_length(text)")
    )
