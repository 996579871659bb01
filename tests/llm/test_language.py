"""Test language identification: forward-backward against brute force, and holdout accuracy."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpus import collect_dicts, create_documents_df, with_extra_columns
from tests.rows import create_df
from tickengine.llm.crf import forward_backward
from tickengine.llm.jobs import HOLDOUT_CONDITION, document_languages
from tickengine.llm.language import LanguageModel

# Three synthetic languages, all of which share the word "ta".
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "sun"],
    "bb": ["zür", "ek", "osh", "mi"],
    "cc": ["жа", "ну"],
}


def generate_language_text(lang: str, count: int, seed: int = 0) -> str:
    rng = Random(seed)
    words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(count)]
    return " ".join(
        "ta" if 0 < i < count - 1 and i % 5 == 0 else word
        for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (lang, generate_language_text(lang, 40, seed))
        for lang in SYLLABLES
        for seed in range(1, 30)
    ]
    edge_case_rows = [
        (None, generate_language_text("bb", 40)),
        ("dd", None),
        ("dd", "123"),
        *rows[:1] * 50,
    ]
    return with_extra_columns(
        create_df(spark, "lang string, text string", rows + edge_case_rows),
        "draw",
        "rank",
    )


@pytest.fixture(scope="module")
def model(labelled) -> LanguageModel:
    return LanguageModel.fit(labelled, max_examples=60, steps=60)


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([5, 1, 3])
    potentials = rng.random((5, 3, 3))
    transitions = rng.normal(size=(3, 3))
    marginals, counts = forward_backward(potentials, lengths, transitions)
    expected_counts = np.zeros((3, 3))
    for chain, length in enumerate(lengths):
        paths, steps = list(product(range(3), repeat=length)), np.arange(length)
        weights = np.array([potentials[steps, path, chain].prod() for path in paths])
        weights *= np.exp(
            [sum(transitions[pair] for pair in pairwise(path)) for path in paths]
        )
        expected_marginals = np.zeros((length, 3))
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_marginals[steps, path] += probability
            for pair in pairwise(path):
                expected_counts[pair] += probability
        assert marginals[:length, :, chain] == pytest.approx(expected_marginals)
    assert counts == pytest.approx(expected_counts)


def test_detects_code_switching_and_labels_shared_words_by_context(spark, model):
    segments = [
        ("aa", generate_language_text("aa", 12)),
        ("cc", generate_language_text("cc", 8).upper()),
        ("bb", generate_language_text("bb", 20)),
    ]
    text = "¡" + ", 42 😀 ".join(segment_text for _, segment_text in segments)
    (row,) = collect_dicts(model.identify(create_documents_df(spark, [text])))
    assert [
        (segment["lang"], text[segment["start"] : segment["end"]])
        for segment in row["segments"]
    ] == segments
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.5, abs=0.01))
    assert (model.crf.transitions.argmax(axis=1) == range(3)).all()


def test_handles_edge_case_duplicate_and_long_texts(spark, model):
    mostly_cc = (
        f"{generate_language_text('aa', 30_000)} {generate_language_text('cc', 70_000)}"
    )
    evenly_mixed = " ".join(generate_language_text(lang, 20) for lang in SYLLABLES)
    texts = [
        None,
        "",
        "12 ?! 😀",
        "kalomi",
        "kalomi",
        "ka" * 100_000,
        mostly_cc,
        evenly_mixed,
    ]
    documents = with_extra_columns(
        create_documents_df(spark, texts), "score", "lang_pred"
    )
    rows = collect_dicts(model.identify(documents))
    predictions = [(row["lang_pred"], round(row["score"], 1)) for row in rows]
    assert predictions[:-1] == [("und", 0)] * 3 + [("aa", 1)] * 3 + [("cc", 0.7)]
    assert (
        collect_dicts(model.keep_identified(documents))
        == collect_dicts(documents)[3:-1]
    )
    assert model.identify(create_documents_df(spark, [])).collect() == []


def test_fit_is_independent_of_partitioning(labelled, model):
    refitted_model = LanguageModel.fit(
        labelled.repartition(5), max_examples=60, steps=60
    )
    assert refitted_model.languages == model.languages == tuple(SYLLABLES)
    assert (refitted_model.crf.weights == model.crf.weights).all()


def test_untrained_model_ties_and_empty_training_set_predicts_undetermined(
    spark, labelled
):
    documents = create_documents_df(spark, ["жану"])
    for training_df, expected in [
        (labelled, ("aa", 0.3333)),
        (labelled.limit(0), ("und", 0.0)),
    ]:
        predictions_df = LanguageModel.fit(training_df, steps=0).identify(documents)
        assert_rows_equal(predictions_df.select("lang_pred", "score"), [expected])


def test_holdout_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    masked_df = documents.withColumn(
        "lang", F.expr(f"IF({HOLDOUT_CONDITION}, 'xx', lang)")
    )
    masked_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_dicts(
        document_languages(spark, str(tmp_path)).join(documents, "doc_id")
    )
    is_correct = [row["lang_pred"] == row["lang"] for row in rows if row["held_out"]]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
    assert all(row["lang_pred"] != "xx" and 0 <= row["score"] <= 1 for row in rows)
