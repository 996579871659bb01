"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Its result
is materialized as Parquet in the shared checkpoint directory to avoid recomputation. All stages
process full texts and return no rows for empty input. All but the last preserve the input columns.

    spark-submit --conf spark.tickengine.llm.pseudonymSecret=... corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns
from tickengine.llm.batches import sanitize_utf8
from tickengine.llm.decontamination import Benchmark
from tickengine.llm.jobs import (
    PSEUDONYM_SECRET_CONF,
    default_tokenizer_file,
    get_pseudonym_key,
)
from tickengine.llm.language import LanguageModel
from tickengine.llm.minhash import SimilarityConfig, drop_near_duplicates
from tickengine.llm.packing import pack_documents
from tickengine.llm.pseudonyms import pseudonymize_text
from tickengine.llm.tables import read_corpus
from tickengine.session import build_session
from tickengine.sources.scratch import replace_materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which no corpus language accounts for at least half of the words.

    The model is trained on a bounded sample of documents with a ``lang`` label. Texts that are
    null, empty or contain no letters are dropped; if no document is labelled, only those are
    dropped. Duplicate rows are treated identically.
    """
    return LanguageModel.fit(docs).keep_identified(docs, min_score=0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate cluster.

    One copy of each duplicate row is kept. Rows with no words or a null ID are never clustered.
    """
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with the benchmark.

    Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return Benchmark(read_corpus(spark, sf_dir, "benchmark")).drop_documents(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII and recompute ``n_chars`` from the updated text.

    No rows are dropped, and null texts remain null.
    """
    pseudonymized_df = docs.withColumn(
        "text", pseudonymize_text(sanitize_utf8("text"), get_pseudonym_key(spark))
    )
    return with_columns(pseudonymized_df, n_chars="bigint(length(text))")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack the resulting pieces into 1,024-token sequences.

    A null or empty text yields only the EOS token. Equal-length pieces are ordered by ``doc_id``.
    """
    return with_columns(
        pack_documents(docs, default_tokenizer_file()), ids_crc32="crc32(ids)"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed pieces."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = replace_materialized(docs, stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and benchmark"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        parser.error(f"set {PSEUDONYM_SECRET_CONF}, or anyone can undo the pseudonyms")
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
