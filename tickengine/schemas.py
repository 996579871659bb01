"""Explicit schemas for the tables and JSON messages. Schema inference is never used."""

from collections.abc import Container, Iterable, Mapping

Fields = Mapping[str, str]

# A trade as received from the market-data socket.
TRADE_FIELDS = {
    "symbol": "string",
    "type": "string",
    "exchange": "string",
    "market": "string",
    "price": "double",
    "size": "int",
    "bid": "double",
    "ask": "double",
    "volume": "int",
    "is_continuous": "boolean",
    "time": "string",
    "serial": "string",
}

# A trade or heartbeat on the tick topic.
TICK_FIELDS = {
    **TRADE_FIELDS,
    "id": "string",
    "channel": "string",
    "yesterday_price": "double",
}

# A one-second bar for one symbol.
BAR_FIELDS = {
    "symbol": "string",
    "type": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "emitted_at": "timestamp",
    "last_data_time": "timestamp",
    "real_data_count": "bigint",
    "filled_data_count": "bigint",
    "real_or_filled": "string",
    "vwap_price_per_sec": "double",
    "size_per_sec": "bigint",
    "volume_till_now": "bigint",
    "yesterday_price": "double",
    "price_change_percentage": "double",
}

# One symbol's moving average over one window.
AVERAGE_FIELDS = {
    "symbol": "string",
    "type": "string",
    "ma_type": "string",
    "start_time": "timestamp",
    "end_time": "timestamp",
    "emitted_at": "timestamp",
    "first_in_window": "timestamp",
    "last_in_window": "timestamp",
    "real_data_count": "bigint",
    "filled_data_count": "bigint",
    "sma_value": "double",
    "sum_of_vwap": "double",
    "count_of_vwap": "bigint",
    "window_data_count": "bigint",
}

# Two columns are named differently in the average store.
MESSAGE_TO_STORED_NAMES = {"sma_value": "sma_5", "window_data_count": "data_count"}
STORED_TO_MESSAGE_NAMES = {
    stored_name: name for name, stored_name in MESSAGE_TO_STORED_NAMES.items()
}
STORED_AVERAGE_FIELDS = {
    MESSAGE_TO_STORED_NAMES.get(name, name): AVERAGE_FIELDS[name]
    for name in AVERAGE_FIELDS
}

# Columns that are named differently in JSON.
JSON_NAMES = {
    "is_continuous": "isContinuous",
    "ma_type": "MA_type",
    "start_time": "start",
    "end_time": "end",
    "emitted_at": "current_time",
}

# JSON field names used by the legacy average message format.
LEGACY_JSON_NAMES = {"sma_value": "sma_5", "window_data_count": "5_data_count"}

# Values of the ``type`` field.
BAR_TYPE = "per_sec_data"
AVERAGE_TYPE = "MA_data"

# A daily table's name is one of these prefixes followed by the date.
BAR_TABLE_PREFIX = "sec_table_"
AVERAGE_TABLE_PREFIX = "MA_table_"

# Record schema for all topics. The key or partition column is null if the topic has none.
MESSAGE_COLUMNS = {
    "record_id": "bigint",
    "msg_partition": "int",
    "msg_time": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}
FRAME_COLUMNS = {"frame_id": "bigint", "received_at": "timestamp", "payload": "string"}
TICK_COLUMNS = {"tick_id": "bigint", "received_at": "timestamp", **TICK_FIELDS}
# A tick source uses either the topic schema or the archive schema.
TICK_SOURCE_COLUMNS = {**MESSAGE_COLUMNS, **TICK_COLUMNS}

TABLE_SCHEMAS = {
    "subscriptions": {"symbol": "string", "msg_partition": "int"},
    "reference_prices": {
        "price_id": "bigint",
        "symbol": "string",
        "trade_date": "date",
        "yesterday_price": "double",
    },
    "feed_frames": FRAME_COLUMNS,
    "tick_messages": MESSAGE_COLUMNS,
    "ticks": TICK_COLUMNS,
    "bar_messages": MESSAGE_COLUMNS,
    "ma_messages": MESSAGE_COLUMNS,
    "stored_bars": {"bar_id": "bigint", **BAR_FIELDS},
    "stored_averages": {"average_id": "bigint", **STORED_AVERAGE_FIELDS},
    "recorded_bars": {"bar_id": "bigint", **BAR_FIELDS},
}
OPTIONAL_COLUMNS = dict.fromkeys(
    ["tick_messages", "bar_messages", "ma_messages"], ("msg_partition", "msg_key")
)


def to_ddl(fields: Fields) -> str:
    """Convert ``fields`` to a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


def select_fields(fields: Fields, names: Iterable[str]) -> Fields:
    """Return the subset of ``fields`` listed in ``names``, in that order."""
    return {name: fields[name] for name in names}


def arrival_time_column(columns: Container[str]) -> str:
    """Return a SQL expression for a row's arrival time, based on the available ``columns``."""
    return (
        f"coalesce({', '.join(c for c in ('received_at', 'msg_time') if c in columns)})"
    )
