"""Registry of the jobs exposed by the CLI."""

from tickengine.plans.bars import averaging, building
from tickengine.plans.charts import series
from tickengine.plans.estimates import sketches
from tickengine.plans.feed import archive, decoding, traffic
from tickengine.plans.market import breadth, comovement, signals, trading
from tickengine.plans.models import anomalies, liquidity, next_price
from tickengine.plans.quality import (
    bad_prints,
    feed_audits,
    reconciliation,
    store_audits,
    store_rules,
)
from tickengine.plans.store import compaction, exports, loading, repairs
from tickengine.streaming.bars import averaging as live_averaging
from tickengine.streaming.bars import building as live_building
from tickengine.streaming.charts import board, feeds
from tickengine.streaming.feed import dedupe, fan_out, ingest, monitors
from tickengine.streaming.market import alerts, bursts
from tickengine.streaming.store import daily, service

# Functions that take (spark, settings) and build a streaming job.
STREAM_JOBS = (
    ingest.ingest_job,
    ingest.clock_heartbeats_job,
    dedupe.dedupe_job,
    fan_out.tick_archive_job,
    fan_out.fan_out_job,
    monitors.day_totals_job,
    monitors.receipts_job,
    monitors.latency_job,
    live_building.second_bars_job,
    live_building.closed_bars_job,
    live_averaging.moving_averages_job,
    live_averaging.revised_averages_job,
    live_averaging.unrounded_averages_job,
    live_averaging.ticks_to_averages_job,
    daily.bar_store_job,
    daily.average_store_job,
    daily.average_upsert_job,
    service.service_job,
    feeds.mixed_feed_job,
    feeds.viewer_feed_job,
    feeds.pairing_job,
    board.quote_board_job,
    alerts.price_alerts_job,
    alerts.crossover_alerts_job,
    alerts.stale_alerts_job,
    bursts.bursts_job,
)

# Functions that take (spark, data_dir) and replay a captured table through a streaming job.
REPLAYS = (
    ingest.ingest_feed,
    ingest.stream_clock_heartbeats,
    dedupe.stream_dedupe_trades,
    fan_out.fan_out_tick_topic,
    monitors.stream_day_totals,
    monitors.approx_feed_latency,
    live_building.stream_second_bars,
    live_building.stream_closed_bars,
    live_averaging.stream_moving_averages,
    live_averaging.stream_revised_averages,
    live_averaging.stream_unrounded_averages,
    live_averaging.stream_ticks_to_averages,
    daily.store_bars_daily,
    daily.store_averages_daily,
    daily.upsert_averages_into_store,
    service.run_feed_to_store,
    service.run_live_service,
    feeds.serve_mixed_feed,
    feeds.filter_average_feed,
    feeds.stream_bar_average_join,
    board.stream_quote_board,
    alerts.stream_price_alerts,
    alerts.stream_crossover_alerts,
    alerts.stream_stale_symbol_alerts,
    bursts.stream_trading_bursts,
)

# Functions that take (spark, data_dir) and process full tables in batch.
BATCH_JOBS = (
    decoding.parse_tick_messages,
    decoding.quarantine_bad_messages,
    decoding.message_field_profile,
    traffic.feed_frame_census,
    traffic.subscription_gaps,
    traffic.partition_load,
    archive.dedupe_trades,
    archive.enrich_reference_price,
    archive.fill_quiet_seconds,
    building.second_bars,
    building.minute_candles,
    building.bar_rollups,
    building.carry_forward_prices,
    averaging.sliding_averages_with_bounds,
    averaging.rolling_averages,
    averaging.exponential_averages,
    averaging.daily_moving_averages,
    loading.upsert_bars_into_store,
    loading.backfill_store_from_ticks,
    compaction.compact_stores,
    repairs.merge_split_bars,
    repairs.merge_split_averages,
    repairs.fill_empty_average_columns,
    exports.republish_stored_bars,
    exports.republish_stored_averages,
    exports.export_bars_for_database,
    exports.export_averages_for_database,
    series.chart_price_series,
    series.series_per_symbol,
    feed_audits.lateness_bound_audit,
    feed_audits.heartbeat_outages,
    feed_audits.missed_volume_audit,
    bad_prints.clip_bad_prints,
    store_rules.validate_stored_bars,
    store_rules.validate_stored_averages,
    store_audits.daily_table_counts,
    store_audits.reconcile_stored_averages,
    reconciliation.reconcile_stored_bars,
    store_audits.bar_coverage,
    store_audits.publish_delay_report,
    trading.daily_summary,
    trading.running_day_vwap,
    trading.spread_and_order_flow,
    trading.volume_by_price,
    trading.trades_asof_average,
    signals.crossover_outcomes,
    signals.price_and_volume_spikes,
    signals.volatility_and_drawdown,
    breadth.top_movers,
    breadth.market_breadth,
    comovement.return_correlations,
    comovement.market_beta,
    comovement.comovement_groups,
    sketches.approx_trade_size_quantiles,
    sketches.approx_distinct_activity,
    sketches.approx_busiest_symbols,
    next_price.forecast_next_vwap,
    next_price.predict_next_move,
    liquidity.cluster_symbols,
    anomalies.detect_unusual_trading,
)
