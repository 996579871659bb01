"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    collect_dicts,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.rows import create_df
from tickengine.llm import decontamination, words
from tickengine.llm.decontamination import Benchmark
from tickengine.llm.jobs import benchmark_overlap

QUESTION = generate_text(1, 14)
ITEMS = [
    *[(10, QUESTION), (10, QUESTION), (9, f"{QUESTION} and more")],
    *[(3, "Short, ítem!"), (4, "one"), (None, "no id here"), (5, None), (6, "?!")],
    *((100 + seed, generate_text(seed, 40, 2)) for seed in range(5)),
]


def create_benchmark(spark, items, **options) -> Benchmark:
    return Benchmark(create_df(spark, "item_id bigint, text string", items), **options)


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def searched_plainly(text: str | None) -> tuple:
    ngram_index: dict[tuple, set] = {}
    for item_id, item_text in ITEMS:
        tokens = tokenize(item_text)
        for start in range(max(len(tokens) - 9, 1) if tokens else 0):
            ngram_index.setdefault(tokens[start : start + 10], set()).add(item_id)
    tokens = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in ngram_index}:
        for start in range(len(tokens) - length + 1):
            if ids := ngram_index.get(tokens[start : start + length]):
                matched_positions.update(range(start, start + length))
                matched_ids |= ids - {None}
    return (
        len(tokens),
        len(matched_positions),
        bool(matched_positions),
        sorted(map(str, matched_ids)),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 8000], ids=["whole", "in_parts"])
def test_overlap_matches_brute_force_search(spark, broadcast_bytes):
    nine_words = " ".join(QUESTION.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            QUESTION,
            QUESTION,
            f"So: {QUESTION.replace(' ', '_-').replace('w', 'W')}.",
            nine_words,
        ],
        *["a SHORT ítem", "short Ítem", "short", "ítem", "No id here, someone"],
        *(generate_text(seed, 300, 2) for seed in range(20, 30)),
        f"{generate_text(7, 80_000)} {QUESTION}",
    ]
    documents = with_extra_columns(
        create_documents_df(spark, texts), "n_hit", "spans", "window"
    )
    benchmark = create_benchmark(spark, ITEMS, broadcast_bytes=broadcast_bytes)
    rows = collect_dicts(benchmark.find_in(documents))
    columns = ["n_words", "n_hit", "contaminated", "item_ids"]
    assert [tuple(row[column] for column in columns) for row in rows] == [
        *map(searched_plainly, texts)
    ]
    assert list(rows[0]) == ["doc_id", "text", "window", "odd.name", *columns, "spans"]


def test_removes_contaminated_spans_or_documents(spark):
    texts = [f"Ünë «{QUESTION}» fin", f"Ünë {QUESTION} fin, one.", "clean", None]
    documents = with_extra_columns(
        create_documents_df(spark, texts), "spans", "contaminated"
    )
    benchmark = create_benchmark(spark, ITEMS)
    first, *_, last = QUESTION.split()
    cleaned_texts = [f"Ünë «{first}  {last}» fin", "Ünë  fin, .", "clean", None]
    expected = [
        row | {"text": text}
        for row, text in zip(collect_dicts(documents), cleaned_texts, strict=True)
    ]
    assert collect_dicts(benchmark.remove_spans(documents)) == expected
    assert (
        collect_dicts(benchmark.drop_documents(documents))
        == collect_dicts(documents)[2:]
    )


def test_resolves_hash_collisions_by_comparing_words(monkeypatch):
    monkeypatch.setattr(words, "mix", np.zeros_like)
    hash_index = decontamination._build_hash_index(
        pa.table({"window": ["a b", "c d"], "item_id": ["1", "2"]})
    )
    tokens = words.split_words(pa.array(["a c d b"]))
    ((starts, ends, entries),) = decontamination._find_occurrences(tokens, hash_index)
    assert (starts.tolist(), ends.tolist()) == ([1], [3])
    assert hash_index["item_ids"].take(entries).to_pylist() == [["2"]]


def test_handles_empty_benchmark_and_empty_input(spark):
    benchmark = create_benchmark(spark, [])
    (row,) = collect_dicts(benchmark.find_in(create_documents_df(spark, [QUESTION])))
    assert (row["n_words"], row["contaminated"], row["item_ids"]) == (14, False, [])
    assert benchmark.find_in(create_documents_df(spark, [])).collect() == []


def test_benchmark_overlap_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, benchmark_overlap, sample_dir)
