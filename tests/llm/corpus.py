"""Helpers for building small test corpora. All words and texts are synthetic."""

from collections.abc import Callable, Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tickengine.definitions import load_job_sql

# Edge cases for splitting text into words, characters and lines.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "\n\nÄ ä ß İ \x00 \x1f 漢字 😀\n",
    "x" * 5000,
]


def generate_words(seed: int, count: int, vocab_size: int = 100_000) -> list[str]:
    rng = Random(seed)
    stems = ["w", "wörd", "LongerThanEightBytes"]
    return [
        f"{stems[n % 3]}{n}" for n in (rng.randrange(vocab_size) for _ in range(count))
    ]


def generate_text(seed: int, count: int, vocab_size: int = 100_000) -> str:
    return " ".join(generate_words(seed, count, vocab_size))


def lower_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return (text or "").encode().lower().split()


def create_documents_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with two partitions. IDs are sequential from 0 by default."""
    texts = list(texts)
    doc_ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": doc_ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(2)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns plus one with a dot in its name, all set to the literal 'own'."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("own")))


def collect_dicts(df: DataFrame, sort_key: str = "doc_id") -> list[dict]:
    """Collect rows as dicts ordered by ``sort_key``, with nulls last."""
    return df.toArrow().sort_by(sort_key).to_pylist()


def assert_job_matches_sql(spark: SparkSession, job: Callable, data_dir: str) -> None:
    actual_df = job(spark, data_dir)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = conn.sql(load_job_sql(job))
        assert actual_df.columns == expected.columns
        assert_rows_equal(actual_df, expected.fetchall())
