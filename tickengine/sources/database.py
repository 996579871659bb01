"""Relational database sink: column limits, type downcasting and JDBC inserts."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tickengine.functions.columns import with_columns, first_match, alias_columns
from tickengine.functions.market_time import rounded_local_text
from tickengine.operators.running import RunningAggregate, with_running_aggregates
from tickengine.schemas import Fields
from tickengine.sources.scratch import cached

# Maximum length of each VARCHAR column, in characters.
TEXT_WIDTHS = {"symbol": 10, "type": 50, "ma_type": 50, "real_or_filled": 10}

# Number of rows per JDBC insert batch.
INSERT_GROUP_SIZE = 10

_DOWNCAST_BY_TYPE = {
    "bigint": "int({})".format,
    "double": "float({})".format,
    "timestamp": rounded_local_text,
}


def reject_reason_expr(fields: Fields) -> str:
    """Build the SQL for a row's reject reason: 'too_long', 'too_large', or null if it is valid."""
    string_cols = [name for name, dtype in fields.items() if dtype == "string"]
    bigint_cols = [name for name, dtype in fields.items() if dtype == "bigint"]
    return first_match(
        too_long=" OR ".join(
            f"char_length({name}) > {TEXT_WIDTHS[name]}" for name in string_cols
        ),
        too_large=" OR ".join(
            f"NOT {name} <=> try_cast({name} AS int)" for name in bigint_cols
        ),
    )


def downcast_columns(df: DataFrame, fields: Fields) -> DataFrame:
    """Downcast numbers to 32 bits and format timestamps as local time, rounded to the second.

    The rows must already fit the database's column limits.
    """
    casts = {
        name: _DOWNCAST_BY_TYPE[dtype](name)
        for name, dtype in fields.items()
        if dtype in _DOWNCAST_BY_TYPE
    }
    return with_columns(df, **casts)


@dataclass(frozen=True)
class Database:
    """A JDBC database. Its driver must be on Spark's classpath."""

    url: str = field(repr=False)
    insert_group_size: int = INSERT_GROUP_SIZE
    connections: int = 8

    def insert_missing(self, df: DataFrame, fields: Fields) -> None:
        """Insert each row into its ``table_name``, skipping any ``record_id`` already stored.

        ``df`` must come from ``downcast_columns``. Tables are created on first use. New rows
        continue the table's ``row_id`` sequence without gaps, in ``record_id`` order, regardless
        of which job inserts them.
        """
        timestamp_cols = [
            name for name, dtype in fields.items() if dtype == "timestamp"
        ]
        typed_df = with_columns(
            df, **{name: f"cast({name} AS timestamp_ntz)" for name in timestamp_cols}
        )
        id_ranges_df = df.groupBy("table_name").agg(
            *alias_columns(a="min(record_id)", b="max(record_id)")
        )
        for table, min_id, max_id in id_ranges_df.collect():
            incoming_df = typed_df.filter(f"table_name = '{table}'").select(
                "record_id", *fields
            )
            self._append(
                incoming_df.limit(0).selectExpr("bigint(NULL) AS row_id", "*"), table
            )
            bounds = {
                "partitionColumn": "record_id",
                "lowerBound": min_id,
                "upperBound": max_id,
            }
            existing_df = df.sparkSession.read.format("jdbc").load(
                **self._options(table), **bounds
            )
            (max_row_id,) = existing_df.selectExpr("coalesce(max(row_id), 0)").first()
            overlap_df = existing_df.filter(f"record_id BETWEEN {min_id} AND {max_id}")
            with cached(
                incoming_df.join(overlap_df, "record_id", "left_anti")
            ) as missing_df:
                if missing_df.count():
                    ranked_df = with_running_aggregates(
                        missing_df,
                        [],
                        ["record_id"],
                        {"rank": RunningAggregate("sum", "1")},
                    )
                    row_id_expr = f"{max_row_id} + rank AS row_id"
                    self._append(
                        ranked_df.selectExpr(row_id_expr, *incoming_df.columns), table
                    )

    def _options(self, table: str) -> dict[str, object]:
        return {
            "url": self.url,
            # Years after 9999 are formatted with a plus sign, which is invalid in a table name.
            "dbtable": table.replace("+", ""),
            "batchsize": self.insert_group_size,
            "numPartitions": self.connections,
        }

    def _append(self, df: DataFrame, table: str) -> None:
        widths = {name: TEXT_WIDTHS[name] for name in df.columns if name in TEXT_WIDTHS}
        column_types = ", ".join(
            f"{name} VARCHAR({width})" for name, width in widths.items()
        )
        writer = df.write.format("jdbc").options(**self._options(table))
        writer.option("createTableColumnTypes", column_types).mode("append").save()
