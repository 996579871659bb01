"""Decode topic messages, quarantine invalid ones and profile their JSON schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.operators.messages import (
    IS_DECODED,
    HAS_DECODE_ERROR,
    MESSAGE_TEXT,
    decode_averages,
    decode_bars,
    decode_ticks,
    extract_from_json,
)
from tickengine.operators.ticks import with_archive_columns
from tickengine.schemas import TICK_COLUMNS, TICK_FIELDS
from tickengine.sources.reports import write_report
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.tables import read_repartitioned, write_table

TOPIC_TABLES = {
    "ticks": "tick_messages",
    "bars": "bar_messages",
    "averages": "ma_messages",
}

_DECODERS = {"ticks": decode_ticks, "bars": decode_bars, "averages": decode_averages}

# "12" and 12 are indistinguishable when parsed as strings. Insert a tag after the opening quote
# of every JSON string so that a value's first character identifies its type.
_TAG_STRINGS_EXPR = (
    rf"""regexp_replace({MESSAGE_TEXT}, r'"((?:[^"\\]++|\\.)*+"?)', '"s$1')"""
)
_JSON_TYPE_BY_FIRST_CHAR = {
    "s": "text",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
    "0": "number",
}


def parse_tick_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the tick topic as typed rows and report archived and rejected message counts.

    A tick requires a symbol and a valid timestamp. Other invalid fields become null. The archive
    is schema-compatible with the ``ticks`` table, so any job on that table can read it.
    """
    output_path = resolve_output_folder(spark, output_dir)
    observation = Observation()
    ticks = decode_ticks(read_repartitioned(spark, data_dir, "tick_messages")).observe(
        observation,
        *alias_columns(
            archived=f"count_if({IS_DECODED})", left_out=f"count_if({HAS_DECODE_ERROR})"
        ),
    )
    payload_columns = [name for name in TICK_FIELDS if name != "time"]
    metadata_columns = ["record_id", "msg_partition", "tick_time"]
    valid_ticks = with_archive_columns(ticks.filter(IS_DECODED)).select(
        *TICK_COLUMNS, *metadata_columns
    )
    archive = write_table(valid_ticks, f"{output_path}/ticks")
    write_report(spark, output_path, "counts", observation.get)
    return archive.select(*metadata_columns, *payload_columns)


def quarantine_bad_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages from all three topics with their error reason and raw bytes.

    The report lists valid and invalid counts per topic, which sum to the topic's input count.
    """
    output_path = resolve_output_folder(spark, output_dir)
    topic_dfs = [
        with_columns(
            _DECODERS[topic](read_repartitioned(spark, data_dir, table), []),
            topic=f"'{topic}'",
        ).selectExpr(
            "topic",
            "record_id",
            "msg_time",
            "fault AS reason",
            "msg_value AS raw_value",
        )
        for topic, table in TOPIC_TABLES.items()
    ]
    count_exprs = {
        f"{topic}_{status}": f"count_if(topic = '{topic}' AND reason {null_check})"
        for topic in TOPIC_TABLES
        for status, null_check in [("usable", "IS NULL"), ("unusable", "IS NOT NULL")]
    }
    observation = Observation()
    messages = reduce(DataFrame.unionByName, topic_dfs).observe(
        observation, *alias_columns(**count_exprs)
    )
    quarantine = write_table(
        messages.filter("reason IS NOT NULL"), f"{output_path}/quarantine"
    )
    write_report(spark, output_path, "counts", observation.get)
    return quarantine


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by profiling how often and when each JSON field appears in each topic."""
    return profile_json_fields(
        {
            topic: read_repartitioned(spark, data_dir, table)
            for topic, table in TOPIC_TABLES.items()
        }
    )


def profile_json_fields(messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per topic, top-level field and type, with its share of the topic's objects.

    No schema is assumed. If an object has duplicate keys, the last value is used.
    """
    topic_dfs = [
        _group_by_json_schema(df).withColumn("topic", F.lit(topic))
        for topic, df in messages_by_topic.items()
    ]
    schema_counts = materialize(reduce(DataFrame.unionByName, topic_dfs), "shapes")
    type_cases = " ".join(
        f"WHEN '{char}' THEN '{json_type}'"
        for char, json_type in _JSON_TYPE_BY_FIRST_CHAR.items()
    )
    group_columns = alias_columns(
        field_name="substr(name, 2)",
        value_kind=f"CASE substr(initials, position + 1, 1) {type_cases} END",
    )
    is_last_occurrence = "position + array_position(reverse(names), name) = size(names)"
    field_stats = (
        schema_counts.selectExpr("*", "posexplode(names) AS (position, name)")
        .filter(is_last_occurrence)
        .groupBy("topic", *group_columns)
        .agg(
            *alias_columns(
                messages="sum(messages)", first="min(first_seen)", last="max(last_seen)"
            )
        )
    )
    topic_totals = schema_counts.groupBy("topic").agg(
        *alias_columns(objects="sum(messages)")
    )
    return field_stats.join(F.broadcast(topic_totals), "topic").selectExpr(
        "topic",
        "field_name",
        "value_kind",
        "messages AS message_count",
        "messages / objects AS share",
        "first AS first_seen",
        "last AS last_seen",
    )


def _group_by_json_schema(messages: DataFrame) -> DataFrame:
    """Group a topic's JSON objects by field names and types, a low-cardinality key."""
    type_codes = (
        "array_join(transform(map_values(body), value -> substr(value, 1, 1)), '', 'n')"
    )
    schema_exprs = {
        "names": "map_keys(body)",
        "initials": f"translate({type_codes}, '-123456789', '0000000000')",
    }
    return (
        extract_from_json(
            messages, _TAG_STRINGS_EXPR, "map<string, string>", schema_exprs
        )
        .filter("names IS NOT NULL")
        .groupBy(*schema_exprs)
        .agg(
            *alias_columns(
                messages="count(*)",
                first_seen="min(msg_time)",
                last_seen="max(msg_time)",
            )
        )
    )
