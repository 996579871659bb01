"""JSON parsing with stricter validation than ``from_json`` and per-field error handling.

A message must be exactly one complete JSON object. A field that does not match its declared type
becomes null without affecting the other fields.
"""

import re
from secrets import token_hex

_SENTINEL = f"seal{token_hex(6)}"
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_EPOCH_MICROS = r"^[0-9]{16}\z"
_ISO_TIMESTAMP = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)\z"
)


def parse_object(text: str, object_type: str) -> str:
    """Parse ``text`` as ``object_type``; null unless it is exactly one complete JSON object.

    ``from_json`` ignores trailing content and returns the same all-null row for ``{}`` and for
    malformed input. Wrapping the text in a two-element array that ends with a sentinel
    distinguishes these cases in a single pass. The array's key and the sentinel use a random
    token, so a message cannot close the array early and inject its own sentinel.
    """
    wrapped = f"""concat('{{"{_SENTINEL}":[', {text}, ',{{"{_SENTINEL}":""}}]}}')"""
    item_type = re.sub("^struct<", f"struct<{_SENTINEL} string, ", object_type)
    items = f"from_json({wrapped}, '{_SENTINEL} array<{item_type}>', {_OPTIONS}).{_SENTINEL}"
    has_sentinel = f"size(items) = 2 AND get(items, 1)['{_SENTINEL}'] = ''"
    return f"transform(array({items}), items -> IF({has_sentinel}, get(items, 0), NULL))[0]"


def parse_epoch_micros(text: str) -> str:
    """Parse exactly 16 digits of epoch microseconds as a timestamp; null for any other input."""
    return f"IF({is_epoch_micros(text)}, timestamp_micros(try_cast({text} AS bigint)), NULL)"


def is_epoch_micros(text: str) -> str:
    """Check for exactly 16 ASCII digits, which excludes epoch milliseconds and nanoseconds.

    The cast is a fast path for nearly every row. The slower regex is needed only for leading zeros.
    """
    is_in_range = f"try_cast({text} AS bigint) >= {10**15}"
    return f"(octet_length({text}) = 16 AND ({is_in_range} OR {text} RLIKE r'{_EPOCH_MICROS}'))"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp with an explicit offset or ``Z``; null for any other input."""
    with_seconds = (
        f"IF(substr({text}, 17, 1) = ':', {text}, overlay({text}, ':00', 17, 0))"
    )
    return f"IF({text} RLIKE r'{_ISO_TIMESTAMP}', try_cast({with_seconds} AS timestamp), NULL)"


def wire_type(data_type: str) -> str:
    """Return the type to parse as. Timestamps stay strings so Spark cannot assume an offset."""
    return "string" if data_type == "timestamp" else data_type


def validate_field(raw: str, data_type: str, text: str, path: str) -> str:
    """Return a parsed field as ``data_type``, nulling invalid values that ``from_json`` accepts.

    ``from_json`` coerces a nested object or array in a string field to JSON text. ``text`` is
    reparsed to check the original type at ``path`` only for the rare values that look nested.
    """
    if data_type == "timestamp":
        return parse_iso_timestamp(raw)
    if data_type == "double":
        return f"IF(abs({raw}) < double('inf'), {raw}, NULL)"
    if data_type == "string":
        actual_type = (
            f"schema_of_variant(try_variant_get(try_parse_json({text}), '{path}'))"
        )
        looks_nested = f"substr({raw}, 1, 1) IN ('{{', '[')"
        return f"IF({looks_nested}, IF({actual_type} <> 'STRING', NULL, {raw}), {raw})"
    return raw
