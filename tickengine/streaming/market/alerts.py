"""Alerts for large price moves, moving average crossovers and stale symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickengine.functions.columns import with_columns, first_match, alias_columns
from tickengine.functions.market_time import market_date, period_start
from tickengine.functions.prices import crossover_direction
from tickengine.operators.averages import ma_type
from tickengine.operators.day_blocks import SYMBOL_DAY_KEY, SYMBOL_DAY_PARTITION
from tickengine.operators.latest import get_latest_per_key
from tickengine.operators.lookup import SkewAwareLookup, cached_lookup
from tickengine.operators.messages import decode_averages, decode_bars, decode_ticks
from tickengine.operators.previous_close import get_previous_closes, with_price_change
from tickengine.operators.quiet_runs import track_quiet_runs
from tickengine.operators.ticks import IS_TRADE
from tickengine.schemas import to_ddl
from tickengine.sources.scratch import cached
from tickengine.sources.stores import PartitionedStore, append_batch, read_batches
from tickengine.sources.tables import read_table_at, table_path
from tickengine.streaming.clock import Clock, after_every_window
from tickengine.streaming.history import KeyedTable
from tickengine.streaming.intake import filter_valid_rows, mark_late, read_stream
from tickengine.streaming.jobs import StreamJob
from tickengine.streaming.replay import build_replay_settings
from tickengine.streaming.settings import StreamSettings
from tickengine.streaming.sinks import read_update_sink, build_update_writer

PRICE_ALERT_FIELDS = {
    "symbol": "string",
    "trade_date": "date",
    "direction": "string",
    "record_id": "bigint",
    "tick_time": "timestamp",
    "price": "double",
    "yesterday_price": "double",
    "price_change_percentage": "double",
}
CROSSOVER_FIELDS = {
    "symbol": "string",
    "end_time": "timestamp",
    "direction": "string",
    "sma_5": "double",
    "sma_15": "double",
}
STALE_ALERT_FIELDS = {
    "symbol": "string",
    "quiet_from": "timestamp",
    "quiet_until": "timestamp",
    "quiet_seconds": "bigint",
    "resumed": "boolean",
}

_PRICE_ALERT_KEY = [*SYMBOL_DAY_KEY, "direction"]
_CROSSOVER_STATE_SCHEMA = (
    "symbol string, trade_date date, end_time timestamp, is_up boolean"
)


def price_alerts_job(
    spark: SparkSession,
    settings: StreamSettings,
    reference_prices: str,
    threshold: float = 3.0,
) -> StreamJob:
    """Alert when a trade is at least ``threshold`` percent away from the previous close.

    The ``reference_prices`` table is reloaded for each batch, so a new day needs no restart. Alerts
    are deduplicated against the sink by symbol, day and direction. An alert is corrected only by a
    trade that was published before the triggering trade but read after it.
    """
    if threshold <= 0:
        raise ValueError("the threshold is a positive percentage")

    def write_alerts(trades: DataFrame, batch_id: int) -> None:
        session = trades.sparkSession
        alert_store = PartitionedStore(
            session, settings.sink, to_ddl(PRICE_ALERT_FIELDS)
        )
        with cached(trades):
            days = alert_store.parts_of(trades)
            closes = read_table_at(session, reference_prices, "reference_prices").where(
                F.col("trade_date").isin([F.lit(day).cast("date") for day in days])
            )
            valid_closes = get_previous_closes(closes.where("yesterday_price > 0"))
            with cached_lookup(valid_closes, SYMBOL_DAY_KEY) as lookup:
                moves = with_columns(
                    _detect_large_moves(trades, lookup, threshold),
                    revision=f"{batch_id}L",
                )
                first_alerts = _get_first_alerts(
                    moves.unionByName(alert_store.read_log(days, before=batch_id))
                )
                alert_store.append(
                    first_alerts.where(f"revision = {batch_id}"), batch_id
                )

    ticks = filter_valid_rows(
        decode_ticks(read_stream(spark, settings), ["type", "price", "size"]), "ticks"
    )
    trades = ticks.where(IS_TRADE).selectExpr(
        "symbol",
        f"{market_date('tick_time')} AS trade_date",
        "record_id",
        "tick_time",
        "price",
    )
    return StreamJob(
        spark, settings, {"alerts": trades.writeStream.foreachBatch(write_alerts)}
    )


def read_price_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Read the current alerts from a ``price_alerts_job`` sink."""
    return _get_first_alerts(
        PartitionedStore(spark, sink, to_ddl(PRICE_ALERT_FIELDS))
        .read_log()
        .drop("revision")
    )


def stream_price_alerts(
    spark: SparkSession, data_dir: str, threshold: float = 3.0
) -> DataFrame:
    """Replay the tick topic and return each symbol's first large rise and fall of each day."""
    settings = build_replay_settings(spark, data_dir, "tick_messages")
    price_alerts_job(
        spark, settings, table_path(data_dir, "reference_prices"), threshold
    ).run()
    return read_price_alerts(spark, settings.sink)


def crossover_alerts_job(spark: SparkSession, settings: StreamSettings) -> StreamJob:
    """Read the moving average topic and alert when a symbol's 5- and 15-second SMAs cross.

    The averages are compared only once they are final, so Spark emits the comparisons in event-time
    order. The latest ``is_up`` state per symbol and day is persisted between batches.
    """

    def write_alerts(comparisons: DataFrame, batch_id: int) -> None:
        state_path = f"{settings.checkpoint}/last_sides"
        state_table = KeyedTable(
            comparisons.sparkSession,
            state_path,
            _CROSSOVER_STATE_SCHEMA,
            SYMBOL_DAY_KEY,
        )
        with cached(comparisons):
            days = state_table.days_of(comparisons)
            if not days:
                return
            previous_state = state_table.read(days, before=batch_id)
            history = comparisons.unionByName(previous_state, allowMissingColumns=True)
            crossovers = with_columns(
                history,
                was_up=f"lag(is_up) OVER ({SYMBOL_DAY_PARTITION} ORDER BY end_time)",
            ).where("is_up <> was_up")
            alerts = with_columns(
                crossovers, direction=crossover_direction("sma_5", "sma_15")
            )
            append_batch(alerts.selectExpr(*CROSSOVER_FIELDS), settings.sink, batch_id)
            latest_state = get_latest_per_key(
                comparisons, SYMBOL_DAY_KEY, "end_time", ["end_time", "is_up"]
            )
            state_table.update(latest_state, batch_id, days)

    clock = Clock(spark, settings, after_every_window)
    decoded = decode_averages(
        clock.read(), ["ma_type", "sma_value"], event_time="end_time"
    )
    averages = filter_valid_rows(mark_late(decoded, "end_time", settings), "averages")
    latest_sma_exprs = {
        f"sma_{n}": f"max_by(sma_value, IF(ma_type = '{ma_type(n)}', record_id, NULL))"
        for n in (5, 15)
    }
    sma_pairs = (
        clock.watermark(averages, "end_time")
        .where("sma_value > 0")
        .groupBy("symbol", "end_time")
        .agg(*alias_columns(**latest_sma_exprs))
    )
    comparisons = with_columns(
        sma_pairs.where("sma_5 <> sma_15"),
        is_up="sma_5 > sma_15",
        trade_date=market_date("end_time"),
    )
    writer = comparisons.writeStream.foreachBatch(write_alerts)
    return StreamJob(spark, settings, {"alerts": writer}, clock)


def stream_crossover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the moving average topic and return every crossover of the 5- and 15-second SMAs."""
    settings = build_replay_settings(spark, data_dir, "ma_messages")
    crossover_alerts_job(spark, settings).run()
    return read_batches(spark, settings.sink, to_ddl(CROSSOVER_FIELDS)).drop("batch")


def stale_alerts_job(
    spark: SparkSession, settings: StreamSettings, min_quiet_seconds: int = 5
) -> StreamJob:
    """Alert as soon as a symbol has had only gap-filled bars for ``min_quiet_seconds``.

    The alert is updated while the gap continues and when trading resumes. If a delayed trade brings
    the gap below the minimum, the alert is retracted by an update with ``quiet_seconds`` set to 0.
    """
    if min_quiet_seconds < 1:
        raise ValueError("a quiet run lasts at least one second")
    clock = Clock(spark, settings)
    decoded = decode_bars(clock.read(), ["real_or_filled"])
    bars = filter_valid_rows(mark_late(decoded, "start_time", settings), "bars").select(
        "symbol",
        *alias_columns(
            epoch_second="unix_seconds(start_time)",
            is_real="real_or_filled <=> 'real'",
            # Event times can exceed the pandas timestamp range, so cap them at the arrival time.
            seen_at=period_start("least(start_time, msg_time)", 1),
        ),
    )
    quiet_runs = track_quiet_runs(
        clock.watermark(bars, "seen_at").dropDuplicates(), min_quiet_seconds
    )
    alerts = with_columns(
        quiet_runs,
        quiet_from="timestamp_seconds(first_second)",
        quiet_until="timestamp_seconds(first_second + seconds)",
        quiet_seconds="seconds",
    ).selectExpr(*STALE_ALERT_FIELDS)
    return StreamJob(
        spark, settings, {"alerts": build_update_writer(alerts, settings.sink)}, clock
    )


def read_stale_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """Read the latest alerts from a ``stale_alerts_job`` sink, excluding retracted ones."""
    alerts = read_update_sink(spark, sink, STALE_ALERT_FIELDS, ["symbol", "quiet_from"])
    return alerts.where("quiet_seconds > 0")


def stream_stale_symbol_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bar topic and return every gap of five or more seconds without a trade."""
    settings = build_replay_settings(spark, data_dir, "bar_messages")
    stale_alerts_job(spark, settings).run()
    return read_stale_alerts(spark, settings.sink)


def _detect_large_moves(
    trades: DataFrame, closes: SkewAwareLookup, threshold: float
) -> DataFrame:
    price_changes = with_price_change(closes.join(trades, "inner"), "price")
    direction = first_match(
        up=f"price_change_percentage >= {threshold}D",
        down=f"price_change_percentage <= -{threshold}D",
    )
    moves = with_columns(price_changes, direction=direction).where(
        "direction IS NOT NULL"
    )
    return moves.selectExpr(*PRICE_ALERT_FIELDS)


def _get_first_alerts(moves: DataFrame) -> DataFrame:
    value_columns = [name for name in moves.columns if name not in _PRICE_ALERT_KEY]
    return moves.groupBy(*_PRICE_ALERT_KEY).agg(
        *alias_columns(**{name: f"min_by({name}, record_id)" for name in value_columns})
    )
