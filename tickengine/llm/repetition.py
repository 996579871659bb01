"""Repetition-based text quality filters, computed in a single pass without a shuffle.

The default thresholds come from Rae et al., "Scaling Language Models: Methods, Analysis & Insights
from Training Gopher" (2021), table A1.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tickengine.llm.arrays import (
    sizes_to_bounds,
    hash_slices,
    merge_ranges,
    mix,
    factorize,
    segment_sums,
)
from tickengine.llm.batches import apply_text_udf, with_struct_fields
from tickengine.llm.words import RollingHash, WordBatch, split_words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class RepetitionLimits:
    """The minimum word count and maximum ratios for a text to pass the filter.

    ``top_ngram`` and ``duplicate_ngram`` map each n-gram length to be measured to its threshold.
    """

    min_words: int = 10
    repeat_word_percent: int = 20
    symbol: float = 0.10
    duplicate_line: float = 0.30
    duplicate_line_char: float = 0.20
    top_ngram: Mapping[int, float] = field(
        default_factory=lambda: {2: 0.20, 3: 0.18, 4: 0.16}
    )
    duplicate_ngram: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )

    def by_column(self) -> dict[str, float]:
        """Return the threshold for each ratio column, in rule evaluation order."""
        return {
            "dup_line_share": self.duplicate_line,
            "dup_line_char_share": self.duplicate_line_char,
            **{f"top_{n}gram_share": limit for n, limit in self.top_ngram.items()},
            **{
                f"dup_{n}gram_share": limit for n, limit in self.duplicate_ngram.items()
            },
            "symbol_share": self.symbol,
        }


def measure_repetition(
    documents: DataFrame, limits: RepetitionLimits | None = None, column: str = "text"
) -> DataFrame:
    """Add repetition metrics and the filter result to each row. Words split on ASCII whitespace.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line. ``dup_line_share`` is their
      fraction of non-blank lines, and ``dup_line_char_share`` their fraction of word characters.
    - ``n_repeat_words``: words in a repeated 5-word window, including its first occurrence.
    - ``top_<n>gram_share``: largest fraction of word characters due to any one repeated n-gram.
    - ``dup_<n>gram_share``: fraction of word characters inside an n-gram seen earlier in the text,
      counting each character once.
    - ``base_failed``: too few words or too many repeated words. ``failed_rule`` is ``base`` or the
      first ratio above its threshold, and ``kept`` is true if no rule fails. A ratio equal to its
      threshold passes.

    Null and empty texts have all-zero metrics and fail the minimum word count. Rows are evaluated
    independently, regardless of length, so duplicate rows give identical results and empty input
    gives empty output. Input columns with the same names as the added columns are overwritten.
    """
    return with_struct_fields(
        documents, _repetition_column(column, limits or RepetitionLimits())
    )


def drop_repetitive(
    documents: DataFrame, limits: RepetitionLimits | None = None, column: str = "text"
) -> DataFrame:
    """Return the rows that ``measure_repetition`` marks as ``kept``, unchanged."""
    return documents.filter(
        _repetition_column(column, limits or RepetitionLimits())["kept"]
    )


def _repetition_column(column: str, limits: RepetitionLimits) -> Column:
    schema = pa.schema(
        dict.fromkeys(_COUNT_COLUMNS, pa.int64())
        | {"base_failed": pa.bool_(), "kept": pa.bool_(), "failed_rule": pa.string()}
        | dict.fromkeys(limits.by_column(), pa.float64())
    )
    return apply_text_udf(column, schema, partial(_evaluate_rules, limits=limits))


def _evaluate_rules(texts: pa.Array, limits: RepetitionLimits) -> dict:
    metrics = _compute_metrics(split_words(texts), limits)
    base_failed = (metrics["n_words"] < limits.min_words) | (
        100 * metrics["n_repeat_words"]
        > limits.repeat_word_percent * metrics["n_words"]
    )
    thresholds = limits.by_column()
    failures = np.stack(
        [base_failed, *(metrics[name] > limit for name, limit in thresholds.items())]
    )
    passed = ~failures.any(axis=0)
    failed_rule = pa.array(["base", *thresholds]).take(
        pa.array(failures.argmax(axis=0), mask=passed)
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": passed,
        "failed_rule": failed_rule,
    }


def _compute_metrics(
    words: WordBatch, limits: RepetitionLimits
) -> dict[str, np.ndarray]:
    texts = words.texts
    char_offsets = sizes_to_bounds(texts.begins_character())
    cumulative_chars = sizes_to_bounds(
        char_offsets[words.ends] - char_offsets[words.starts]
    )
    word_chars = np.diff(cumulative_chars[words.bounds])
    denominator = np.maximum(word_chars, 1)

    def sum_per_text(word_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return segment_sums(values, np.searchsorted(word_indices, words.bounds))

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        starts, ends = merge_ranges(starts, ends)
        return (
            sum_per_text(starts, cumulative_chars[ends] - cumulative_chars[starts])
            / denominator
        )

    symbol_counts = np.diff(
        np.searchsorted(np.flatnonzero(texts.matches(SYMBOLS)), texts.bounds)
    )
    line_starts, line_ends, is_duplicate = _analyze_lines(words)
    line_counts = sum_per_text(line_starts, np.ones_like(line_starts))
    dup_line_counts = sum_per_text(line_starts, is_duplicate)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": symbol_counts,
        "symbol_share": symbol_counts / denominator,
        "n_dup_lines": dup_line_counts,
        "dup_line_share": dup_line_counts / np.maximum(line_counts, 1),
        "dup_line_char_share": compute_coverage(
            line_starts[is_duplicate], line_ends[is_duplicate]
        ),
    }

    max_n = max([REPEAT_WINDOW, *limits.top_ngram, *limits.duplicate_ngram])
    for n, starts, counts, is_first in _find_repeated_ngrams(words, max_n):
        if n == REPEAT_WINDOW:
            merged_starts, merged_ends = merge_ranges(starts, starts + n)
            metrics["n_repeat_words"] = sum_per_text(
                merged_starts, merged_ends - merged_starts
            )
        if n in limits.top_ngram:
            first_starts = starts[is_first]
            max_chars = np.zeros(len(texts), np.int64)
            ngram_chars = counts[is_first] * (
                cumulative_chars[first_starts + n] - cumulative_chars[first_starts]
            )
            np.maximum.at(max_chars, words.text_of[first_starts], ngram_chars)
            metrics[f"top_{n}gram_share"] = np.minimum(max_chars / denominator, 1.0)
        if n in limits.duplicate_ngram:
            metrics[f"dup_{n}gram_share"] = compute_coverage(
                starts[~is_first], starts[~is_first] + n
            )
    return metrics


def _analyze_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's word range and whether it occurred earlier in the same text."""
    texts = words.texts
    newlines = np.flatnonzero(texts.bytes == ord("\n"))
    starts = np.sort(np.concatenate([texts.bounds[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, texts.bounds[1:]]))
    start_word = np.searchsorted(words.starts, starts)
    end_word = np.searchsorted(words.starts, ends)
    has_words = start_word < end_word
    hashes = hash_slices(texts.data, starts[has_words], ends[has_words])
    codes, first_indices = factorize(hashes + mix(words.text_of[start_word[has_words]]))
    return (
        start_word[has_words],
        end_word[has_words],
        first_indices[codes] < np.arange(len(codes)),
    )


def _find_repeated_ngrams(
    words: WordBatch, max_n: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, counts, is_first)`` for repeated n-grams, with n from 2 to ``max_n``.

    An n-gram can repeat only if its first n - 1 words do, so each pass prunes the candidates.
    """
    rolling_hash = RollingHash(words.hashes())
    text_salt = mix(words.text_of)
    starts = np.arange(len(words))
    for n in range(2, max_n + 1):
        starts = starts[words.room[starts] >= n]
        codes, first_indices = factorize(rolling_hash.at(starts, n) + text_salt[starts])
        counts = np.bincount(codes)[codes]
        repeated = np.flatnonzero(counts > 1)
        starts = starts[repeated]
        yield n, starts, counts[repeated], first_indices[codes[repeated]] == repeated
