"""Stream ingestion: read the source topic, then count and quarantine invalid messages."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickengine.functions.columns import with_columns, first_match, alias_columns
from tickengine.functions.market_time import more_than_seconds_apart
from tickengine.functions.strict_json import parse_epoch_micros
from tickengine.operators.messages import IS_DECODED, HAS_DECODE_ERROR, decode_ticks
from tickengine.schemas import MESSAGE_COLUMNS, Fields, arrival_time_column
from tickengine.sources.scratch import cached
from tickengine.sources.stores import append_batch
from tickengine.sources.topics import ReadOptions, open_topic
from tickengine.streaming.settings import StreamSettings

# A rejected record holds the original message, so that it can be republished, and the reason.
REJECT_COLUMNS = (*MESSAGE_COLUMNS, "fault AS reason")


def read_stream(
    spark: SparkSession,
    settings: StreamSettings,
    columns: Fields = MESSAGE_COLUMNS,
    source: str | None = None,
    position_metric: str | None = None,
) -> DataFrame:
    """Read the job's source as a stream, or read another ``source`` with the same options."""
    options = ReadOptions(
        progress_dir=settings.checkpoint,
        start=settings.start,
        max_per_batch=settings.max_per_batch,
        min_tasks=settings.min_tasks,
        tolerate_data_loss=settings.tolerate_data_loss,
        position_metric=position_metric,
    )
    return open_topic(source or settings.source).stream(spark, columns, options)


def normalise_ticks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalise JSON messages and archived ticks (``TICK_SOURCE_COLUMNS``) to a common schema.

    Returns ``tick_id``, ``received_at``, ``symbol``, ``tick_time``, the ``columns`` and ``fault``.
    """
    archived_struct = (
        f"struct(tick_id, received_at, symbol, time, {', '.join(columns)}) AS archived"
    )
    decoded = decode_ticks(df.selectExpr(*MESSAGE_COLUMNS, archived_struct), columns)
    archived_time = parse_epoch_micros("archived.time")
    archived_error = first_match(
        no_symbol="archived.symbol IS NULL", bad_time=f"{archived_time} IS NULL"
    )
    source_exprs = {
        "tick_id": ("record_id", "archived.tick_id"),
        "received_at": ("msg_time", "archived.received_at"),
        "tick_time": ("tick_time", archived_time),
        "fault": ("fault", archived_error),
        **{name: (name, f"archived.{name}") for name in ["symbol", *columns]},
    }
    output_exprs = {
        name: f"IF(archived.tick_id IS NULL, {message}, {archive})"
        for name, (message, archive) in source_exprs.items()
    }
    return decoded.select(*alias_columns(**output_exprs))


def mark_late(df: DataFrame, event_time: str, settings: StreamSettings) -> DataFrame:
    """Set ``fault`` to 'late' on valid rows that arrived too long after their ``event_time``."""
    arrival_time = arrival_time_column(df.columns)
    is_late = more_than_seconds_apart(
        event_time, arrival_time, settings.lateness_seconds
    )
    existing_error = "fault" if "fault" in df.columns else "NULL"
    return with_columns(
        df, fault=f"coalesce({existing_error}, IF({is_late}, 'late', NULL))"
    )


def observe_error_counts(df: DataFrame, metric_name: str) -> DataFrame:
    """Report row counts by ``fault`` in the query's progress, under ``metric_name``."""
    counts = alias_columns(
        accepted=f"count_if({IS_DECODED})",
        unreadable="count_if(fault <> 'late')",
        late="count_if(fault = 'late')",
    )
    return df.observe(metric_name, *counts)


def filter_valid_rows(df: DataFrame, metric_name: str) -> DataFrame:
    """Count all rows with ``observe_error_counts`` and return those without a ``fault``."""
    return (
        observe_error_counts(df.drop("msg_key", "msg_value"), metric_name)
        .filter(IS_DECODED)
        .drop("fault")
    )


def for_each_valid_batch(
    df: DataFrame,
    metric_name: str,
    settings: StreamSettings,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Decode each batch once, quarantine invalid rows and pass the rest to ``process_batch``."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter(HAS_DECODE_ERROR).selectExpr(*REJECT_COLUMNS)
            append_batch(rejected_df, settings.rejects_folder, batch_id)
            process_batch(batch_df.filter(IS_DECODED), batch_id)

    pruned_df = with_columns(df, msg_value=f"IF({HAS_DECODE_ERROR}, msg_value, NULL)")
    return observe_error_counts(pruned_df, metric_name).writeStream.foreachBatch(
        route_batch
    )
