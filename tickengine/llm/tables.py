"""Read and validate text corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.sources.tables import table_path

# Required columns per table; extra columns are allowed.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "captures": ("url", "fetched_at"),
    "url_lists": ("list_name", "pattern", "action", "listed_on", "expires_on"),
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of table ``name`` from ``data_dir``, checking that required ones exist."""
    df = spark.read.parquet(table_path(data_dir, name))
    if missing := [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]:
        raise ValueError(f"the table {name} lacks the columns {', '.join(missing)}")
    return df
