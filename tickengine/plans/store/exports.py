"""Republish bars and averages to their topics, or export them to the relational database."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import with_columns, alias_columns
from tickengine.functions.market_time import daily_table_name, market_date
from tickengine.operators.messages import (
    IS_DECODED,
    MILLISECOND_FORMAT,
    decode_averages,
    decode_bars,
    to_json_expr,
)
from tickengine.operators.running import RunningAggregate, with_running_aggregates
from tickengine.schemas import (
    AVERAGE_FIELDS,
    AVERAGE_TABLE_PREFIX,
    BAR_FIELDS,
    BAR_TABLE_PREFIX,
    STORED_TO_MESSAGE_NAMES,
    Fields,
)
from tickengine.sources.database import (
    INSERT_GROUP_SIZE,
    Database,
    reject_reason_expr,
    downcast_columns,
)
from tickengine.sources.scratch import materialize, resolve_output_folder
from tickengine.sources.stores import (
    PartitionedStore,
    get_next_batch_id,
    overwrite_day_partitions,
)
from tickengine.sources.tables import read_repartitioned
from tickengine.sources.topics import KafkaTopic, open_topic


def republish_stored_bars(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Replay the bar store to ``topic`` (a Kafka topic or a directory), keyed by symbol.

    A rerun against the same directory appends only the bars not yet published there.
    """
    return _republish(
        read_repartitioned(spark, data_dir, "stored_bars"), "bar_id", BAR_FIELDS, topic
    )


def republish_stored_averages(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Replay the average store to ``topic``, using the current message schema's field names."""
    stored_averages = read_repartitioned(spark, data_dir, "stored_averages")
    renamed_averages = stored_averages.withColumnsRenamed(STORED_TO_MESSAGE_NAMES)
    return _republish(renamed_averages, "average_id", AVERAGE_FIELDS, topic)


def export_bars_for_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
    insert_group_size: int = INSERT_GROUP_SIZE,
) -> DataFrame:
    """Export the bar topic as daily tables, rejecting rows that do not fit the database schema.

    The tables are written to a directory and, if ``jdbc_url`` is set, inserted into the database.
    """
    bars = decode_bars(read_repartitioned(spark, data_dir, "bar_messages"))
    exported = _export(
        bars, BAR_FIELDS, BAR_TABLE_PREFIX, output_dir, jdbc_url, insert_group_size
    )
    return _build_export_report(exported, "vwap_price_per_sec", "size_per_sec")


def export_averages_for_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    jdbc_url: str | None = None,
    insert_group_size: int = INSERT_GROUP_SIZE,
) -> DataFrame:
    """Export the average topic as daily tables, like ``export_bars_for_database``."""
    averages = decode_averages(read_repartitioned(spark, data_dir, "ma_messages"))
    exported = _export(
        averages,
        AVERAGE_FIELDS,
        AVERAGE_TABLE_PREFIX,
        output_dir,
        jdbc_url,
        insert_group_size,
    )
    return _build_export_report(exported, "ma_type", "sma_value", "window_data_count")


def _republish(
    df: DataFrame, id_column: str, fields: Fields, address: str | None
) -> DataFrame:
    """Publish ``df`` and return the messages, each with its source row id."""
    spark = df.sparkSession
    start_time_json = to_json_expr(["start_time"], MILLISECOND_FORMAT)
    messages = df.filter("symbol IS NOT NULL").select(
        id_column,
        *alias_columns(
            msg_key="symbol",
            msg_value=to_json_expr(fields, MILLISECOND_FORMAT),
            field_count=" + ".join(f"int({name} IS NOT NULL)" for name in fields),
            start_text=f"""IF(start_time IS NULL, NULL, split_part({start_time_json}, '"', 4))""",
        ),
    )
    topic = open_topic(resolve_output_folder(spark, address))
    topic.claim(spark, writer=f"republished by {id_column}")
    if isinstance(topic, KafkaTopic):
        topic.publish(messages, batch_id=0)
        return messages
    message_schema = {
        **dict(messages.dtypes),
        "msg_key": "binary",
        "msg_value": "binary",
    }
    unpublished = messages.join(
        topic.read(spark, message_schema), id_column, "left_anti"
    )
    topic.publish(unpublished, get_next_batch_id(spark, topic.path))
    published = topic.read(spark, message_schema)
    return with_columns(
        published, msg_key="string(msg_key)", msg_value="string(msg_value)"
    )


def _export(
    decoded_messages: DataFrame,
    fields: Fields,
    table_prefix: str,
    output_dir: str | None,
    jdbc_url: str | None,
    insert_group_size: int,
) -> DataFrame:
    """Overwrite each day's partitions of accepted and rejected rows, and return their union."""
    output_path = resolve_output_folder(decoded_messages.sparkSession, output_dir)
    trade_date_expr = market_date("start_time")
    metadata_exprs = {
        "trade_date": trade_date_expr,
        "table_name": daily_table_name(table_prefix, trade_date_expr),
        "reject_reason": reject_reason_expr(fields),
    }
    staged_rows = materialize(
        decoded_messages.filter(IS_DECODED).select(
            "record_id", *alias_columns(**metadata_exprs), *fields
        ),
        "export",
    )
    numbered_rows = with_running_aggregates(
        downcast_columns(
            staged_rows.filter("reject_reason IS NULL").drop("reject_reason"), fields
        ),
        keys=["table_name"],
        order=["record_id"],
        totals={"row_id": RunningAggregate("sum", "1")},
    )
    batched_rows = with_columns(
        numbered_rows, insert_group=f"(row_id - 1) DIV {insert_group_size}"
    )
    partitions = PartitionedStore(
        staged_rows.sparkSession, f"{output_path}/tables", batched_rows.schema
    ).parts_of(staged_rows)
    accepted = overwrite_day_partitions(
        batched_rows, f"{output_path}/tables", partitions
    )
    rejected = overwrite_day_partitions(
        staged_rows.filter("reject_reason IS NOT NULL"),
        f"{output_path}/rejected",
        partitions,
    )
    if jdbc_url:
        Database(jdbc_url, insert_group_size).insert_missing(accepted, fields)
    return accepted.unionByName(
        rejected.select("record_id", *metadata_exprs), allowMissingColumns=True
    )


def _build_export_report(exported: DataFrame, *extra_columns: str) -> DataFrame:
    return exported.selectExpr(
        "record_id",
        "table_name",
        "reject_reason",
        "row_id",
        "symbol",
        "start_time AS start_local",
        "emitted_at AS emitted_local",
        *extra_columns,
    )
