"""A streaming quote board with one row per symbol."""

from pyspark.sql import DataFrame, SparkSession

from tickengine.functions.columns import alias_columns
from tickengine.functions.market_time import market_date
from tickengine.operators.ticks import IS_HEARTBEAT, IS_TRADE
from tickengine.schemas import TICK_SOURCE_COLUMNS
from tickengine.sources.scratch import cached
from tickengine.streaming.history import KeyedTable
from tickengine.streaming.intake import filter_valid_rows, normalise_ticks, read_stream
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings

_BOARD_SCHEMA = (
    "symbol string, trade_date date, "
    "last_trade struct<tick_time timestamp, tick_id bigint, price double, size int, "
    "bid double, ask double>, "
    "day_high double, day_low double, day_size bigint, last_heartbeat timestamp"
)

# Aggregate expressions that merge entries for the same symbol and day.
_DAILY_AGG_EXPRS = {
    "last_trade": "max(last_trade)",
    "day_high": "max(day_high)",
    "day_low": "min(day_low)",
    "day_size": "sum(day_size)",
}


def quote_board_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Maintain each symbol's latest trade and quote, daily range and latest heartbeat.

    The source is the tick topic or archive. Each micro-batch is merged into the board snapshot
    preceding that batch, so retries are idempotent. Only changed symbols are written.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        board = _open_board_table(batch_df.sparkSession, settings.sink)
        with cached(_merge_entries_per_symbol(batch_df)) as changes:
            existing = board.read(before=batch_id).join(changes, "symbol", "left_semi")
            board.update(
                _merge_entries_per_symbol(existing.unionByName(changes)), batch_id
            )

    rows = read_stream(spark, settings, TICK_SOURCE_COLUMNS)
    ticks = filter_valid_rows(
        normalise_ticks(rows, ["type", "price", "size", "bid", "ask"]), "ticks"
    )
    trade_exprs = {
        "trade_date": market_date("tick_time"),
        "last_trade": "struct(tick_time, tick_id, price, size, bid, ask)",
        "day_high": "price",
        "day_low": "price",
        "day_size": "bigint(size)",
    }
    entries = ticks.filter(f"{IS_TRADE} OR {IS_HEARTBEAT}").select(
        "symbol",
        *alias_columns(
            **{
                name: f"IF({IS_TRADE}, {sql}, NULL)"
                for name, sql in trade_exprs.items()
            }
        ),
        *alias_columns(last_heartbeat=f"IF({IS_HEARTBEAT}, tick_time, NULL)"),
    )
    return StreamJob(
        spark, settings, {"board": entries.writeStream.foreachBatch(upsert_batch)}
    )


def read_quote_board(spark: SparkSession, sink: str) -> DataFrame:
    """Read the output of ``quote_board_job``, with one row per symbol that has traded."""
    return (
        _open_board_table(spark, sink)
        .read()
        .filter("trade_date IS NOT NULL")
        .selectExpr(
            "symbol",
            "trade_date",
            "last_trade.tick_time AS last_time",
            "last_trade.price AS last_price",
            "last_trade.size AS last_size",
            "last_trade.bid",
            "last_trade.ask",
            "day_high",
            "day_low",
            "day_size",
            "last_heartbeat",
        )
    )


def stream_quote_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the tick archive and return the final state of the quote board."""
    settings = build_replay_settings(spark, data_dir, "ticks")
    quote_board_job(spark, settings).run()
    return read_quote_board(spark, settings.sink)


def _open_board_table(spark: SparkSession, sink: str) -> KeyedTable:
    return KeyedTable(spark, sink, _BOARD_SCHEMA, ["symbol"], daily=False)


def _merge_entries_per_symbol(entries: DataFrame) -> DataFrame:
    """Aggregate entries by symbol and day, keeping each symbol's latest day and heartbeat."""
    heartbeat_agg = alias_columns(last_heartbeat="max(last_heartbeat)")
    daily_stats = entries.groupBy("symbol", "trade_date").agg(
        *alias_columns(**_DAILY_AGG_EXPRS), *heartbeat_agg
    )
    latest_day_exprs = {
        name: f"max_by({name}, trade_date)"
        for name in ["trade_date", *_DAILY_AGG_EXPRS]
    }
    return daily_stats.groupBy("symbol").agg(
        *alias_columns(**latest_day_exprs), *heartbeat_agg
    )
