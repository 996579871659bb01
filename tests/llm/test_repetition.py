"""Test repetition metrics against a pure Python n-gram counting reference."""

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_dicts,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tickengine.llm.jobs import repetition_report
from tickengine.llm.repetition import (
    RepetitionLimits,
    drop_repetitive,
    measure_repetition,
)


def tokenize(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def compute_reference_metrics(text: str) -> dict:
    words = tokenize(text)
    word_chars = sum(map(len, words))
    line_counts = Counter(line for line in text.split("\n") if tokenize(line))
    dup_line_chars = sum(
        (count - 1) * len("".join(tokenize(line)))
        for line, count in line_counts.items()
    )
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_share": (line_counts.total() - len(line_counts))
        / max(line_counts.total(), 1),
        "dup_line_char_share": dup_line_chars / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        counts, first_index = Counter(ngrams), {
            ngram: i for i, ngram in reversed(list(enumerate(ngrams)))
        }
        if n < 5:
            top_chars = max(
                (
                    count * len("".join(ngram))
                    for ngram, count in counts.items()
                    if count > 1
                ),
                default=0,
            )
            metrics[f"top_{n}gram_share"] = min(top_chars / max(word_chars, 1), 1)
            continue
        dup_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if first_index[ngram] < i
            for k in range(n)
        }
        metrics[f"dup_{n}gram_share"] = sum(len(words[i]) for i in dup_positions) / max(
            word_chars, 1
        )
        if n == 5:
            repeat_positions = {
                i + k
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for k in range(n)
            }
            metrics["n_repeat_words"] = len(repeat_positions)
            metrics["base_failed"] = len(words) < 10 or 100 * len(
                repeat_positions
            ) > 20 * len(words)
    return metrics


def assert_matches_reference_metrics(rows: list[dict], texts: list[str | None]) -> None:
    for row, text in zip(rows, texts, strict=True):
        expected = compute_reference_metrics(text or "")
        assert {name: row[name] for name in expected} == pytest.approx(expected)
        assert row["kept"] == (row["failed_rule"] is None)
        assert not (row["kept"] and row["base_failed"])


def test_metrics_match_reference_for_edge_case_repetitive_duplicate_and_long_texts(
    spark,
):
    rng = Random(1)
    lines = [
        generate_text(seed, seed % 7, 4) + " #" * (seed % 2) for seed in range(12)
    ] + ["", " ", "\r"]
    repetitive_texts = ["\n".join(rng.choices(lines, k=size)) for size in range(40)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[-2:],
        generate_text(1, 60_000, 30),
    ]
    assert_matches_reference_metrics(
        collect_dicts(measure_repetition(create_documents_df(spark, texts))), texts
    )


def test_report_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    report = collect_dicts(repetition_report(spark, sample_dir))
    documents = collect_dicts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    assert_matches_reference_metrics(
        report[::5], [row["text"] for row in documents[::5]]
    )
    kept_by_doc_id = {row["doc_id"]: row["kept"] for row in report}
    labels = collect_dicts(spark.read.parquet(f"{sample_dir}/labels.parquet"))
    confusion_matrix = Counter(
        (row["quality"], kept_by_doc_id[row["doc_id"]]) for row in labels
    )
    assert confusion_matrix[1, True] > 9 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_thresholds_are_inclusive(spark):
    def make_repeated_5gram_text(word_count: int) -> str:
        return f"a b c d e {generate_text(2, word_count - 10)} a b c d e"

    lines = "\n".join([*(generate_text(seed, 9) for seed in range(6)), *["x"] * 4])
    texts = [
        make_repeated_5gram_text(50),
        make_repeated_5gram_text(49),
        generate_text(3, 10),
        generate_text(3, 9),
    ]
    actual = collect_dicts(
        measure_repetition(create_documents_df(spark, [*texts, lines, f"{lines}\nx"]))
    )
    expected = [None, "base", None, "base", None, "dup_line_share"]
    assert [row["failed_rule"] for row in actual] == expected


def test_supports_custom_ngram_lengths(spark):
    limits = RepetitionLimits(min_words=1, top_ngram={}, duplicate_ngram={2: 0.4})
    (row,) = collect_dicts(
        measure_repetition(create_documents_df(spark, ["ab c ab c"]), limits)
    )
    assert (row["dup_2gram_share"], row["failed_rule"]) == (0.5, "dup_2gram_share")


def test_conflicting_columns_are_overwritten_by_metrics_and_preserved_by_filter(spark):
    documents_df = with_extra_columns(
        create_documents_df(spark, [generate_text(1, 20), "no"]), "KEPT", "n_words"
    )
    metrics_df = measure_repetition(documents_df)
    assert "KEPT" not in metrics_df.columns
    actual = [(row["n_words"], row["odd.name"]) for row in collect_dicts(metrics_df)]
    assert actual == [(20, "own"), (1, "own")]
    assert (
        collect_dicts(drop_repetitive(documents_df)) == collect_dicts(documents_df)[:1]
    )


def test_empty_input_returns_no_rows(spark):
    assert measure_repetition(create_documents_df(spark, [])).collect() == []
