"""Test the pipeline end to end. The languages, benchmark item and card number are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import collect_dicts, with_extra_columns
from tests.llm.test_language import SYLLABLES, generate_language_text
from tests.rows import create_df
from tickengine.llm.jobs import default_tokenizer_file
from tickengine.sources.scratch import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CARD = "4111111111111111"
QUESTION = generate_language_text("aa", 15, seed=999)


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows: list[tuple]) -> str:
        documents = create_df(
            spark, DOCUMENTS_SCHEMA, [(*row, None, None) for row in rows]
        )
        conflicting_columns_df = with_extra_columns(
            documents, "score", "kept", "n_hit", "kinds", "start"
        )
        conflicting_columns_df.write.parquet(f"{tmp_path}/documents.parquet")
        benchmark = create_df(spark, "item_id bigint, text string", [(1, QUESTION)])
        benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_each_stage_processes_previous_stage_output(spark, corpus):
    clean_rows = [
        (i, generate_language_text(lang, 80, i), lang)
        for i, lang in enumerate(list(SYLLABLES) * 10)
    ]
    data_dir = corpus(
        [
            *clean_rows,
            clean_rows[5],
            (30, f"{generate_language_text('bb', 9000, 30)} {CARD}", None),
            (31, f"{generate_language_text('aa', 40, 31)} {QUESTION}", "aa"),
            *[(32, clean_rows[0][1], "aa"), (33, f"{clean_rows[1][1]} ekekek", "bb")],
            *[(34, None, "aa"), (35, "", None), (36, "1 2 3", "aa")],
        ]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    expected_ids_by_stage = [[*range(34), 5], range(32), range(31), range(31)]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        assert [row["doc_id"] for row in collect_dicts(docs)] == sorted(expected_ids)
        assert docs.dtypes == input_dtypes

    texts = [row["text"] for row in collect_dicts(docs)]
    assert texts[:30] == [text for _, text, _ in clean_rows]
    assert texts[30][-16:].isdigit() and CARD not in texts[30]
    tokens_by_doc = [[] for _ in texts]
    for piece in collect_dicts(corpus_pipeline.run(spark, data_dir), "start"):
        tokens_by_doc[piece["doc_id"]] += np.frombuffer(piece["ids"], "<u4").tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert [tokenizer.decode(doc_tokens[:-1]) for doc_tokens in tokens_by_doc] == texts


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, corpus):
    data_dir = corpus([(1, "some words", None), (None, "more", None), (3, "42", None)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, data_dir)
    assert [row["doc_id"] for row in collect_dicts(filtered_df)] == [1, None]


def test_empty_corpus_returns_no_rows(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).collect() == []
