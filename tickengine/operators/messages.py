"""Decode JSON messages into typed rows and encode rows as JSON messages.

Decoding never drops or fails on a message. It adds the requested fields, null where they are
missing or mistyped, and a ``fault`` column that is null for a valid message and otherwise the first
matching error code: ``empty``, ``not_object``, ``no_symbol``, ``no_time``, ``bad_time``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from tickengine.functions import strict_json
from tickengine.functions.columns import with_columns, first_match
from tickengine.functions.market_time import MARKET_ZONE
from tickengine.operators.ticks import PADDED_EPOCH_MICROS
from tickengine.schemas import (
    AVERAGE_FIELDS,
    AVERAGE_TYPE,
    BAR_FIELDS,
    BAR_TYPE,
    JSON_NAMES,
    LEGACY_JSON_NAMES,
    TICK_FIELDS,
    TRADE_FIELDS,
    Fields,
    to_ddl,
    select_fields,
)

MESSAGE_TEXT = "try_validate_utf8(string(msg_value))"
HAS_DECODE_ERROR = "fault IS NOT NULL"
IS_DECODED = "fault IS NULL"

# Error codes for raw feed frames that contain no valid trade; the first match is reported.
FRAME_ERROR_CONDITIONS = {
    "malformed": "NOT is_object",
    "control": "NOT event <=> 'data'",
    "no_data": "NOT has_data",
    "bad_trade": "symbol IS NULL OR tick_time IS NULL",
}

MILLISECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def decode_ticks(
    messages: DataFrame, columns: Iterable[str] = TICK_FIELDS
) -> DataFrame:
    """Decode tick messages, adding ``symbol``, ``tick_time``, ``fault`` and ``columns``."""
    fields = select_fields(TICK_FIELDS, ["symbol", "time", *columns])
    value_exprs = _field_value_exprs(fields, "body", MESSAGE_TEXT)
    del value_exprs["time"]
    value_exprs["tick_time"] = strict_json.parse_epoch_micros("body.time")
    return _decode_keyed(messages, fields, value_exprs, "body.time", "tick_time")


def decode_bars(
    messages: DataFrame,
    columns: Iterable[str] = BAR_FIELDS,
    event_time: str = "start_time",
) -> DataFrame:
    """Decode bar messages, adding ``symbol``, ``event_time``, ``fault`` and ``columns``."""
    return _decode_windowed(messages, BAR_FIELDS, columns, event_time)


def decode_averages(
    messages: DataFrame,
    columns: Iterable[str] = AVERAGE_FIELDS,
    event_time: str = "start_time",
) -> DataFrame:
    """Like ``decode_bars``, for moving average messages in the current or legacy format."""
    return _decode_windowed(messages, AVERAGE_FIELDS, columns, event_time)


def decode_bars_or_averages(messages: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Like ``decode_bars``, for a feed that mixes bar and moving average messages."""
    return _decode_windowed(
        messages, {**BAR_FIELDS, **AVERAGE_FIELDS}, columns, "start_time"
    )


def decode_frames(
    frames: DataFrame, columns: Iterable[str] = TRADE_FIELDS
) -> DataFrame:
    """Decode trades from the socket's ``{event, data, id, channel}`` envelope.

    A non-null ``fault`` is a key of ``FRAME_ERROR_CONDITIONS``.
    """
    envelope_fields = {"event": "string", "id": "string", "channel": "string"}
    trade_fields = select_fields(TRADE_FIELDS, ["symbol", "time", *columns])
    value_exprs = {
        **_field_value_exprs(envelope_fields, "body", "payload"),
        **_field_value_exprs(trade_fields, "body.data", "payload"),
        "tick_time": strict_json.parse_epoch_micros("body.data.time"),
        "is_object": "body IS NOT NULL",
        "has_data": "body.data IS NOT NULL",
    }
    del value_exprs["time"]
    json_schema = _build_json_schema(
        {**envelope_fields, "data": _build_json_schema(trade_fields)}
    )
    decoded = extract_from_json(frames, "payload", json_schema, value_exprs)
    return with_columns(decoded, fault=first_match(**FRAME_ERROR_CONDITIONS)).drop(
        "is_object", "has_data"
    )


def extract_from_json(
    df: DataFrame, json_expr: str, json_schema: str, value_exprs: Mapping[str, str]
) -> DataFrame:
    """Parse ``json_expr`` once per row as ``body`` and add ``value_exprs`` computed from it.

    The values pass through ``inline`` to block predicate pushdown. With a plain projection, each
    downstream filter on a field would parse the whole message again.
    """
    struct_args = ", ".join(f"'{name}', {expr}" for name, expr in value_exprs.items())
    body = strict_json.parse_object(json_expr, json_schema)
    struct_array = f"transform(array({body}), body -> named_struct({struct_args}))"
    return df.selectExpr("*", f"inline({struct_array})")


def to_json_expr(columns: Iterable[str], time_format: str = MICROSECOND_FORMAT) -> str:
    """Return SQL that serializes the non-null ``columns`` to JSON, using the market time zone."""
    options = (
        f"""map('timeZone', '{MARKET_ZONE}', 'timestampFormat', "{time_format}")"""
    )
    return f"to_json({_json_struct_expr(columns)}, {options})"


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode each tick as an unkeyed JSON message, including null fields."""
    value_expr = (
        f"to_json({_json_struct_expr(TICK_FIELDS)}, map('ignoreNullFields', 'false'))"
    )
    with_time = with_columns(ticks, time=PADDED_EPOCH_MICROS)
    return with_columns(with_time, msg_key="string(NULL)", msg_value=value_expr).drop(
        "time"
    )


def encode_bars(bars: DataFrame) -> DataFrame:
    """Encode each bar as a message with the processing time, keyed by symbol."""
    return _encode_with_metadata(bars, BAR_FIELDS, BAR_TYPE, "symbol")


def encode_averages(averages: DataFrame, keyed: bool = True) -> DataFrame:
    """Encode each average as a message with the processing time, keyed by symbol by default."""
    return _encode_with_metadata(
        averages, AVERAGE_FIELDS, AVERAGE_TYPE, "symbol" if keyed else "NULL"
    )


def _encode_with_metadata(
    df: DataFrame, fields: Fields, msg_type: str, key_expr: str
) -> DataFrame:
    with_metadata = with_columns(
        df, type=f"'{msg_type}'", emitted_at="current_timestamp()"
    )
    columns = [name for name in fields if name in with_metadata.columns]
    return with_metadata.selectExpr(
        *columns,
        f"string({key_expr}) AS msg_key",
        f"{to_json_expr(columns)} AS msg_value",
    )


def _json_struct_expr(columns: Iterable[str]) -> str:
    struct_args = ", ".join(
        f"'{JSON_NAMES.get(name, name)}', `{name}`" for name in columns
    )
    return f"named_struct({struct_args})"


def _decode_windowed(
    messages: DataFrame, schema: Fields, columns: Iterable[str], event_time: str
) -> DataFrame:
    fields = select_fields(schema, ["symbol", event_time, *columns])
    value_exprs = _field_value_exprs(fields, "body", MESSAGE_TEXT)
    return _decode_keyed(
        messages, fields, value_exprs, f"body.`{JSON_NAMES[event_time]}`", event_time
    )


def _decode_keyed(
    messages: DataFrame,
    fields: Fields,
    value_exprs: Mapping[str, str],
    raw_time: str,
    event_time: str,
) -> DataFrame:
    value_exprs = {
        **value_exprs,
        "is_object": "body IS NOT NULL",
        "has_time": f"{raw_time} IS NOT NULL",
    }
    error_code = first_match(
        empty="coalesce(length(msg_value), 0) = 0",
        not_object="NOT is_object",
        no_symbol="symbol IS NULL",
        no_time="NOT has_time",
        bad_time=f"{event_time} IS NULL",
    )
    decoded = extract_from_json(
        messages, MESSAGE_TEXT, _build_json_schema(fields), value_exprs
    )
    return with_columns(decoded, fault=error_code).drop("is_object", "has_time")


def _get_json_aliases(column: str) -> list[str]:
    legacy_names = [LEGACY_JSON_NAMES[column]] if column in LEGACY_JSON_NAMES else []
    return [JSON_NAMES.get(column, column), *legacy_names]


def _build_json_schema(fields: Fields) -> str:
    json_fields = {
        alias: strict_json.wire_type(data_type)
        for column, data_type in fields.items()
        for alias in _get_json_aliases(column)
    }
    return f"struct<{to_ddl(json_fields)}>"


def _field_value_exprs(fields: Fields, parent: str, json_expr: str) -> dict[str, str]:
    json_path = parent.replace("body", "$", 1)
    value_exprs = {}
    for column, data_type in fields.items():
        candidates = [
            strict_json.validate_field(
                f"{parent}.`{alias}`", data_type, json_expr, f"{json_path}.{alias}"
            )
            for alias in _get_json_aliases(column)
        ]
        value_exprs[column] = f"coalesce({', '.join(candidates)})"
    return value_exprs
