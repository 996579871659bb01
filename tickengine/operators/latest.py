"""One row per key out of many."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickengine.functions.columns import alias_columns


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], version: str, columns: Sequence[str]
) -> DataFrame:
    """``keys`` and the ``columns`` of each key's row with the highest ``version``, nulls included.

    ``version`` must be unique within a key. As an aggregate rather than a ranking window, this
    collapses a much-repeated key inside each task before anything is shuffled.
    """
    winners = {column: f"max_by({column}, {version})" for column in columns}
    return rows.groupBy(*keys).agg(*alias_columns(**winners))
