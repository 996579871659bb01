"""Jobs that run each corpus operator on a directory of tables with production settings."""

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.llm.decontamination import Benchmark
from tickengine.llm.language import LanguageModel
from tickengine.llm.main_text import extract_main_text
from tickengine.llm.minhash import SimilarityConfig, cluster_near_duplicates
from tickengine.llm.packing import pack_documents
from tickengine.llm.passages import repeated_passages
from tickengine.llm.pseudonyms import pseudonymize
from tickengine.llm.repetition import measure_repetition
from tickengine.llm.sharding import write_shards
from tickengine.llm.tables import read_corpus
from tickengine.llm.url_lists import classify_captures
from tickengine.sources.scratch import resolve_output_folder

log = logging.getLogger(__name__)

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.tickengine.llm.pseudonymSecret"
_DEMO_SECRET = "for trial runs only"

HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 <=> 2"


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of 50 or more words duplicated, exactly or nearly, from an earlier document."""
    return repeated_passages(_read_texts(spark, data_dir))


def capture_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each capture against the URL list entries active on its capture date."""
    captures, entries = (
        read_corpus(spark, data_dir, name) for name in ("captures", "url_lists")
    )
    return classify_captures(captures, entries)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark 10-grams per document and summarize matched items."""
    matches = Benchmark(read_corpus(spark, data_dir, "benchmark")).find_in(
        _read_texts(spark, data_dir)
    )
    item_cols = alias_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return matches.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each text and report the replacement count and PII types."""
    pseudonymized = pseudonymize(_read_texts(spark, data_dir), get_pseudonym_key(spark))
    kinds = alias_columns(kinds="array_join(sort_array(array_distinct(kinds)), ',')")
    return pseudonymized.select("doc_id", "text", "n_replaced", *kinds)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(_read_texts(spark, data_dir), default_tokenizer_file())
    checksum = alias_columns(ids_crc32="crc32(ids)")
    return chunks.select(
        "doc_id", "start", "length", *checksum, "doc_tokens", "sequence_id", "offset"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the repetition filter."""
    return measure_repetition(_read_texts(spark, data_dir)).drop("text")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = extract_main_text(pages)
    return extracted.select(
        "page_id", "url", "text", *alias_columns(n_chars="bigint(length(text))")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    documents = read_corpus(spark, data_dir, "documents")
    model = LanguageModel.fit(documents.filter(f"NOT ({HOLDOUT_CONDITION})"))
    predictions = model.identify(documents.select("doc_id", "text"))
    return predictions.select(
        "doc_id",
        *alias_columns(held_out=HOLDOUT_CONDITION),
        "lang_pred",
        "score",
        *alias_columns(n_segments="bigint(size(segments))"),
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text and return their shard assignments."""
    path = f"{resolve_output_folder(spark, output_dir)}/shards"
    assignments = write_shards(read_corpus(spark, data_dir, "documents"), path)
    return assignments.select("doc_id", "shard", "bucket", "depth", "n_bytes")


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret, or an insecure public demo key if unset."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_SECRET_CONF
        )
    return (secret or _DEMO_SECRET).encode()


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary in ``$TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")
