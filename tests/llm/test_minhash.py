"""Test near-duplicate clustering against brute-force pairwise Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    collect_dicts,
    create_documents_df,
    lower_words,
    generate_words,
    generate_text,
    with_extra_columns,
)
from tickengine.llm import linking
from tickengine.llm.jobs import duplicate_classes
from tickengine.llm.minhash import (
    NUM_PERMUTATIONS,
    SimilarityConfig,
    circulant_permutations,
    drop_near_duplicates,
    cluster_near_duplicates,
    shingle_sets,
    compute_signatures,
)


def brute_force_clusters(texts: list[str | None], threshold_pct: int) -> list[tuple]:
    shingles = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        - {()}
        for words in map(lower_words, texts)
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        intersection_size = len(shingles[left] & shingles[right])
        if intersection_size and 100 * intersection_size >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted([roots[left], roots[right]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def mutate_text(words: list[str], num_edits: int, rng: Random) -> str:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    )


@pytest.mark.parametrize(
    "block_bytes", [1 << 20, 12_000], ids=["one_block", "many_blocks"]
)
def test_clusters_match_brute_force(spark, block_bytes):
    rng = Random(3)
    base_words = generate_words(1, 150)
    chain_words = generate_words(2, 400)
    long_doc_words = generate_words(3, 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[
            "a b c",
            "A  b\nC",
            "a b",
            "c b a",
            " ".join(long_doc_words),
            mutate_text(long_doc_words, 50, rng),
        ],
        *(mutate_text(base_words, rng.randrange(5), rng) for _ in range(120)),
        *(" ".join(chain_words[start : start + 104]) for start in range(0, 290, 8)),
    ]
    rng.shuffle(texts)
    config = SimilarityConfig(threshold=0.85, block_bytes=block_bytes)
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts), config)
    assert_rows_equal(clusters_df, brute_force_clusters(texts, 85))


def test_similarity_threshold_is_inclusive(spark):
    at_threshold = generate_words(1, 104)
    below_threshold = generate_words(2, 104)
    texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
        )
    ]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(threshold=0.85)
    )
    assert [row["component_id"] for row in collect_dicts(clusters_df)] == [0, 0, 2, 3]


def test_clusters_many_near_duplicates_without_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.delattr(linking, "_block_pairs")
    texts = [f"{generate_text(1, 200)} copy{i}" for i in range(3000)]
    clusters_df = cluster_near_duplicates(
        create_documents_df(spark, texts), SimilarityConfig(block_bytes=400_000)
    )
    assert_rows_equal(clusters_df.groupBy("component_id").count(), [(0, 3000)])


def test_separates_templated_pages_without_pairwise_block_comparison(
    spark, monkeypatch
):
    original_block_pairs = linking._block_pairs

    def guarded_block_pairs(members):
        assert members.isEmpty()
        return original_block_pairs(members)

    monkeypatch.setattr(linking, "_FEW_STRAY_BLOCKS", 0)
    monkeypatch.setattr(linking, "_block_pairs", guarded_block_pairs)
    pages = [
        f"{generate_text(1, 80)} {generate_text(seed, 18 + seed % 20)}"
        for seed in range(2, 500)
    ]
    texts = [
        *pages,
        *(
            f"{page} {generate_text(1000, 14 + i % 8)}"
            for i, page in enumerate(pages[:40])
        ),
    ]
    config = SimilarityConfig(threshold=0.85, block_bytes=24_000)
    clusters_df = cluster_near_duplicates(create_documents_df(spark, texts), config)
    assert_rows_equal(clusters_df, brute_force_clusters(texts, 85))


def test_signatures_use_two_permutations_and_estimate_jaccard_similarity():
    initial_perm, extended_perm = circulant_permutations(seed=1)
    circulant_perm = extended_perm[: len(initial_perm)]
    words = generate_words(1, 504)
    assert all(
        (np.sort(perm) == np.arange(len(perm))).all()
        for perm in (initial_perm, circulant_perm)
    )
    shingles = shingle_sets(pa.array([" ".join(words), " ".join(words[:304])]), 5)
    full_signature, prefix_signature = compute_signatures(
        shingles, initial_perm, extended_perm
    )
    positions = initial_perm[shingles[0] % len(initial_perm)]
    for shift in (0, 1, NUM_PERMUTATIONS - 1):
        assert full_signature[shift] == np.roll(circulant_perm, -shift)[positions].min()
    assert (full_signature == prefix_signature).mean() == pytest.approx(0.6, abs=0.07)


def test_removes_duplicates_and_preserves_columns_and_null_ids(spark):
    duplicates_df = create_documents_df(
        spark, [generate_text(1, 30)] * 5 + [None], ids=[-7, -7, 2, 2, None, 3]
    )
    documents = with_extra_columns(duplicates_df, "kept", "group", "root", "payload")
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert [(row["doc_id"], row["kept"]) for row in collect_dicts(deduplicated_df)] == [
        (doc_id, "own") for doc_id in (-7, 3, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_duplicate_classes_match_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, duplicate_classes, sample_dir)
