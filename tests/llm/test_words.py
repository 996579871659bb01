"""Test flattened word arrays against per-text regex tokenization."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tickengine.llm.batches import iter_chunks, map_groups, apply_text_udf
from tickengine.llm.words import LOWER_ALPHANUMERIC, NON_SPACE, RollingHash, split_words
from tickengine.session import temporary_conf

batches = st.lists(
    st.none() | st.text("aB1 ,\n\x00é漢😀", max_size=30), min_size=1, max_size=6
)
similar_words = st.sampled_from(["a", "a\x00", "b" * 8, "b" * 9, "b" * 16 + "c"])


@settings(deadline=None, database=None)
@given(batches, st.sampled_from([NON_SPACE, LOWER_ALPHANUMERIC]))
def test_words_and_spans_match_regex(texts, word_class):
    words = split_words(
        pa.array(["sliced off", *texts], pa.string())[1:], word_class, lower=True
    )
    indices = np.arange(len(words))
    tokens = words.phrases(indices, 1).to_pylist()
    assert list(
        zip(
            words.text_of, tokens, *words.character_spans(indices, indices), strict=True
        )
    ) == [
        (text_index, match[0], *match.span())
        for text_index, text in enumerate(texts)
        for match in re.finditer(f"{word_class}+", (text or "").lower())
    ]


@settings(deadline=None, database=None)
@given(st.lists(similar_words), st.integers(1, 4))
def test_window_hashes_match_iff_words_match(tokens, length):
    rolling_hash = RollingHash(split_words(pa.array([" ".join(tokens)])).hashes())
    windows = [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
    hashes = rolling_hash.everywhere(length).tolist()
    assert hashes == rolling_hash.at(np.arange(len(windows)), length).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_chunks_cover_all_texts_without_splitting_them():
    texts = pa.array(["aaaa", None, "b" * 25, "c", "", "dddd"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 10)] == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert not list(iter_chunks(texts[:0]))


def test_map_groups_reassembles_groups_split_across_arrow_batches(spark):
    schema = pa.schema({"key": pa.int64(), "size": pa.int64()})
    df = spark.range(100).selectExpr("bigint(sqrt(id)) AS key").repartition("key")

    def compute_group_sizes(batch, bounds):
        yield pa.record_batch(
            [batch["key"].take(bounds[:-1]), np.diff(bounds)], schema=schema
        )

    with temporary_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_rows_equal(
            map_groups(df, ["key"], schema, compute_group_sizes),
            [(n, 2 * n + 1) for n in range(10)],
        )


def test_text_udf_receives_invalid_utf8_as_replacement_characters(spark):
    # The invalid UTF-8 is synthetic test data.
    invalid_df = spark.range(1).select(F.expr("string(X'61ff62') AS text"))
    udf_result = apply_text_udf(
        "text", pa.schema({"seen": pa.string()}), lambda texts: {"seen": texts}
    )
    assert invalid_df.select(udf_result["seen"]).first()[0] == "a�b"
