"""Row builders for the service's tables. All symbols and prices are synthetic test data."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickengine.schemas import JSON_NAMES, TABLE_SCHEMAS, Fields

TAIPEI = timezone(timedelta(hours=8))
MARKET_OPEN = datetime(2025, 3, 10, 9, tzinfo=TAIPEI)
TODAY = MARKET_OPEN.date()
# Seconds from market open to midnight.
MIDNIGHT = 15 * 3600

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after market open."""
    return MARKET_OPEN + timedelta(seconds=seconds)


def trade(seconds: float, price: float = 100.0, size: int = 1, **other) -> dict:
    return {
        "received_at": at(seconds),
        "symbol": "A",
        "type": "EQUITY",
        "price": price,
        "size": size,
        "time": str((at(seconds) - _EPOCH) // timedelta(microseconds=1)),
        **other,
    }


def heartbeat(seconds: float, **other) -> dict:
    return trade(
        seconds, 0.0, 0, type="heartbeat", volume=0, serial="heartbeat_serial", **other
    )


def bar(second: int, price: float = 100.0, size: int = 1, **other) -> dict:
    """Build a valid bar row. A size of 0 produces a gap-filled bar."""
    return {
        "symbol": "A",
        "type": "per_sec_data",
        "start_time": at(second),
        "end_time": at(second + 1),
        "emitted_at": at(second + 1.5),
        "last_data_time": at(second + 0.25),
        "real_data_count": 1 if size else 0,
        "filled_data_count": 1,
        "real_or_filled": "real" if size else "filled",
        "vwap_price_per_sec": price if size else 0.0,
        "size_per_sec": size,
        "volume_till_now": size,
        "yesterday_price": 100.0,
        "price_change_percentage": round(price - 100, 2) if size else -100.0,
        **other,
    }


def make_average(
    end: int, seconds: int = 5, value: float = 100.0, bars: int = 1, **other
) -> dict:
    """Build a valid moving average row for a window of ``seconds`` ending at ``end``."""
    return {
        "symbol": "A",
        "type": "MA_data",
        "ma_type": f"{seconds}_MA_data",
        "start_time": at(end - seconds),
        "end_time": at(end),
        "emitted_at": at(end + 1),
        "real_data_count": bars,
        "filled_data_count": 0,
        "sma_value": value,
        "sum_of_vwap": value * bars,
        "count_of_vwap": bars,
        "window_data_count": bars,
        **other,
    }


def as_json(row: dict) -> str:
    fields = {
        JSON_NAMES.get(name, name): row[name] for name in row if name != "received_at"
    }
    return json.dumps(fields, default=datetime.isoformat)


def message(content: dict | str | bytes | None, arrived: float = 0, **other) -> dict:
    """Build a topic record from a row (serialized as JSON) or a raw payload."""
    payload = as_json(content) if isinstance(content, dict) else content
    value = payload.encode() if isinstance(payload, str) else payload
    return {"msg_partition": 0, "msg_time": at(arrived), "msg_value": value, **other}


def frame(
    content: dict | str, arrived: float = 0, event: str = "data", **other
) -> dict:
    """Build a raw feed frame from a trade (wrapped in an event envelope) or arbitrary text."""
    if isinstance(content, dict):
        content = (
            f'{{"event": "{event}", "data": {as_json(content)}, "channel": "trades"}}'
        )
    return {"received_at": at(arrived), "payload": content, **other}


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame held in the JVM, so reading it starts no Python workers."""
    columns = dict(column.split() for column in schema.split(", "))
    named_rows = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(columns, named_rows))


def write_rows(path: Path, table: str, rows: Iterable[dict], first_id: int = 1) -> None:
    """Write one Parquet file for a table. Rows without an ID are numbered in input order."""
    columns = TABLE_SCHEMAS[table]
    rows_with_ids = [
        {next(iter(columns)): row_id, **row}
        for row_id, row in enumerate(rows, first_id)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(columns, rows_with_ids), staging_path)
    staging_path.rename(path)


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    for table in TABLE_SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, rows.get(table, []))
    return str(data_dir)


def _to_arrow_table(columns: Fields, rows: list[dict]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(rows, schema)
