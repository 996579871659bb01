"""Remove character spans from text columns."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def without_spans(text: Column, spans: Column) -> Column:
    """Remove the code points in each span's ``[start, end)`` range from ``text``.

    Spans may overlap and need not be sorted. Null spans remove nothing, and null text stays null.
    """

    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_spans_from_text, texts.to_pylist(), span_lists.to_pylist()),
            pa.string(),
        )

    return F.arrow_udf(remove_spans, "string")(text, spans)


def _remove_spans_from_text(text: str | None, spans: list[dict] | None) -> str | None:
    if text is None or not spans:
        return text
    parts, offset = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        parts.append(text[offset:start])
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
