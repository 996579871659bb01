"""Word- and document-level language identification, with support for mixed-language text."""

import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import alias_columns
from tickengine.llm.arrays import list_array, run_bounds
from tickengine.llm.batches import (
    get_columns,
    apply_text_udf,
    temp_column_name,
    sanitize_utf8,
    with_struct_fields,
)
from tickengine.llm.crf import Crf, fit_crf
from tickengine.llm.words import TextBatch, WordBatch

UNDETERMINED = "und"
# The weights take 1 MiB per language, so this caps the broadcast size.
MAX_LANGUAGES = 256

_CHAIN_WORDS = 256
_SEGMENT_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_PREDICTION_SCHEMA = pa.schema(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "segments": pa.list_(_SEGMENT_TYPE),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """A CRF that labels each word (a run of letters) with one of ``languages``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if there was no
    usable training data. Ties go to the language that sorts first. A prediction uses every word of
    the text and depends on nothing else, so duplicate rows get the same result and empty input
    gives empty output. Output columns replace input columns of the same name.
    """

    languages: tuple[str, ...]
    crf: Crf

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        max_examples: int = 4000,
        example_chars: int = 600,
        steps: int = 200,
    ) -> "LanguageModel":
        """Train a model on the rows that have both ``text`` and ``lang``.

        Uses a hash-based sample of at most ``max_examples`` distinct excerpts, split evenly across
        languages. Each excerpt is ``example_chars`` characters from any offset in its text.
        """
        sample = _sample_training_texts(training_df, max_examples, example_chars)
        words = _split_letter_runs(
            sample["excerpt"].combine_chunks(), _build_letter_lookup()
        )
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        return cls(tuple(languages), fit_crf(words, labels, len(languages), steps))

    def identify(self, documents: DataFrame, column: str = "text") -> DataFrame:
        """Add ``lang_pred``, the language with the highest expected word count, to each row.

        Also adds ``score``, that language's expected fraction of the words, and ``segments``, the
        runs of words with the same most likely ``lang``, from code point ``start`` to ``end``.
        """
        return with_struct_fields(
            documents, self._prediction(documents.sparkSession, column)
        )

    def keep_identified(
        self, documents: DataFrame, min_score: float = 0.5, column: str = "text"
    ) -> DataFrame:
        """Keep the rows where a known language scores at least ``min_score``, without changes.

        If the model has no languages, only texts without letters are dropped.
        """
        if not self.languages:
            return documents.filter(sanitize_utf8(column).rlike(r"\p{L}"))
        pred_col = temp_column_name("language")
        prediction = self._prediction(documents.sparkSession, column)
        scored = documents.select("*", F.explode(F.array(prediction)).alias(pred_col))
        filtered = scored.filter(f"{pred_col}.score > 0").filter(
            F.col(pred_col)["score"] >= min_score
        )
        return filtered.select(*get_columns(documents))

    def _prediction(self, spark: SparkSession, column: str) -> Column:
        tables = _build_letter_lookup(), self.crf.weights, self.crf.transitions
        broadcast_tables = spark.sparkContext.broadcast(tables)
        predict = partial(_predict, languages=self.languages, tables=broadcast_tables)
        return apply_text_udf(column, _PREDICTION_SCHEMA, predict)


def _sample_training_texts(
    training_df: DataFrame, max_examples: int, example_chars: int
) -> pa.Table:
    """Return a stratified sample with one ``excerpt`` per ``lang`` and hash bucket.

    Each bucket keeps the text with the smallest hash, so no task collects an entire language.
    """
    labeled = training_df.select(
        F.col("lang").cast("string"), sanitize_utf8("text").alias("text")
    )
    labeled = labeled.filter(F.col("lang").isNotNull())
    num_languages = labeled.select("lang").distinct().count()
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"{num_languages} languages are more than {MAX_LANGUAGES}")

    start_expr = (
        f"1 + pmod(xxhash64(text), greatest(length(text) - {example_chars}, 0) + 1)"
    )
    candidates = labeled.filter(F.col("text").rlike(r"\p{L}")).select(
        "lang",
        *alias_columns(
            draw="xxhash64(text)",
            excerpt=f"substr(text, {start_expr}, {example_chars})",
        ),
    )
    num_buckets = max(max_examples // max(num_languages, 1), 1)
    grouped = candidates.groupBy(
        "lang", *alias_columns(place=f"pmod(draw, {num_buckets})")
    )
    sample = grouped.agg(*alias_columns(excerpt="min_by(excerpt, draw)")).toArrow()
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def _build_letter_lookup() -> np.ndarray:
    """Return a boolean array, indexed by code point, that is true for letters."""
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _split_letter_runs(texts: pa.Array, is_letter: np.ndarray) -> WordBatch:
    batch = TextBatch(pc.utf8_lower(texts))
    letter_mask = batch.matches("[a-z]").copy()
    non_ascii_offsets = np.flatnonzero(batch.bytes >= 0x80)
    encoded = batch.bytes[non_ascii_offsets]
    code_points = np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
    letter_mask[non_ascii_offsets] = is_letter[code_points][
        np.cumsum(encoded >= 0xC0) - 1
    ]
    return WordBatch(batch, letter_mask)


def _predict(texts: pa.Array, languages: tuple[str, ...], tables: Broadcast) -> dict:
    if not languages:
        num_rows = len(texts)
        return {
            "lang_pred": [UNDETERMINED] * num_rows,
            "score": [0.0] * num_rows,
            "segments": [[]] * num_rows,
        }
    is_letter, weights, transitions = tables.value
    words = _split_letter_runs(texts, is_letter)
    marginals = Crf(weights, transitions).marginals(words, _CHAIN_WORDS)
    label_names = pa.array([*languages, UNDETERMINED])

    expected_counts = np.stack(
        [np.bincount(words.text_of, probs, len(texts)) for probs in marginals.T]
    )
    labels = marginals.argmax(axis=1)
    runs = run_bounds(words.text_of, labels)
    fields = [
        label_names.take(labels[runs[:-1]]),
        *words.character_spans(runs[:-1], runs[1:] - 1),
    ]
    segments = pa.StructArray.from_arrays(fields, fields=_SEGMENT_TYPE)
    return {
        "lang_pred": label_names.take(
            np.where(words.counts, expected_counts.argmax(axis=0), len(languages))
        ),
        "score": np.minimum(
            expected_counts.max(axis=0) / np.maximum(words.counts, 1), 1
        ).round(4),
        "segments": list_array(np.searchsorted(runs, words.bounds), segments),
    }
