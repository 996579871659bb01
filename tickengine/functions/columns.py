"""Build named columns from SQL expression strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace one column of ``df`` per keyword argument."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def first_match(**conditions: str) -> str:
    """Build a CASE expression returning the name of the first true condition, or null if none."""
    branches = " ".join(f"WHEN {sql} THEN '{name}'" for name, sql in conditions.items())
    return f"CASE {branches} END"


def all_not_null(*columns: str) -> str:
    """Build a predicate that checks that all columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"
