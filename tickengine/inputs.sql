-- The relations that the jobs' SQL definitions share. All timestamps in them are UTC.
WITH
messages AS (
    SELECT topic, record_id, msg_partition, timezone('UTC', msg_time) AS msg_time, msg_value,
           CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS body
    FROM (
        SELECT *, try(decode(msg_value)) AS text
        FROM (
            SELECT 'ticks' AS topic, * FROM tick_messages
            UNION ALL BY NAME SELECT 'bars' AS topic, * FROM bar_messages
            UNION ALL BY NAME SELECT 'averages' AS topic, * FROM ma_messages
        )
    )
),
frames AS (
    SELECT *, body ->> 'event' AS event,
           CASE WHEN json_type(body, '$.data') = 'OBJECT' THEN body ->> 'data' END AS data
    FROM (
        SELECT frame_id, timezone('UTC', received_at) AS received_at, payload,
               CASE WHEN json_valid(payload) THEN
                   CASE WHEN json_type(payload) = 'OBJECT' THEN payload END
               END AS body
        FROM feed_frames
    )
),
-- One row per JSON field, read as every type that it fits.
fields AS NOT MATERIALIZED (
    SELECT topic, record_id, name, kind,
           CASE WHEN kind NOT IN ('OBJECT', 'ARRAY') THEN text END AS as_text,
           CASE WHEN kind IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN text::DOUBLE END AS as_double,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT) END AS as_bigint,
           try_cast(as_bigint AS INTEGER) AS as_int,
           CASE WHEN kind = 'BOOLEAN' THEN text::BOOLEAN END AS as_boolean,
           CASE WHEN regexp_full_match(text, '[0-9]{16}') THEN make_timestamp(text::BIGINT) END AS as_epoch,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
               THEN timezone('UTC', try_cast(text AS TIMESTAMPTZ))
           END AS as_instant
    FROM (
        SELECT topic, record_id, field.key AS name, field.type AS kind, field.value ->> '$' AS text
        FROM (
            SELECT topic, record_id, body FROM messages
            UNION ALL SELECT 'frames', frame_id, data FROM frames
        ), json_each(body) AS field
        QUALIFY row_number() OVER (PARTITION BY topic, record_id, field.key ORDER BY field.id DESC) = 1
    )
),
tick_fields AS NOT MATERIALIZED (
    SELECT topic, record_id,
           max(as_epoch) FILTER (name = 'time') AS tick_time,
           max(as_text) FILTER (name = 'symbol') AS symbol,
           max(as_text) FILTER (name = 'type') AS type,
           max(as_text) FILTER (name = 'exchange') AS exchange,
           max(as_text) FILTER (name = 'market') AS market,
           max(as_double) FILTER (name = 'price') AS price,
           max(as_int) FILTER (name = 'size') AS size,
           max(as_double) FILTER (name = 'bid') AS bid,
           max(as_double) FILTER (name = 'ask') AS ask,
           max(as_int) FILTER (name = 'volume') AS volume,
           max(as_boolean) FILTER (name = 'isContinuous') AS is_continuous,
           max(as_text) FILTER (name = 'serial') AS serial,
           max(as_text) FILTER (name = 'id') AS id,
           max(as_text) FILTER (name = 'channel') AS channel,
           max(as_double) FILTER (name = 'yesterday_price') AS yesterday_price,
           (tick_time + INTERVAL 8 HOUR)::DATE AS trade_date
    FROM fields
    GROUP BY topic, record_id
),
-- The usable ticks of the tick topic, and the subscribed trades of the raw feed.
topic_ticks AS (
    SELECT * FROM tick_fields JOIN messages USING (topic, record_id)
    WHERE topic = 'ticks' AND symbol IS NOT NULL AND tick_time IS NOT NULL
),
feed_trades AS (
    SELECT frame_id, msg_partition, tick_fields.*
    FROM tick_fields JOIN frames ON record_id = frame_id JOIN subscriptions USING (symbol)
    WHERE topic = 'frames' AND event = 'data' AND tick_time IS NOT NULL
),
-- The bar and average messages that have a symbol.
published AS NOT MATERIALIZED (
    SELECT *, (start_time + INTERVAL 8 HOUR)::DATE AS trade_date
    FROM (
        SELECT topic, record_id,
               max(as_text) FILTER (name = 'symbol') AS symbol,
               max(as_text) FILTER (name = 'type') AS type,
               max(as_text) FILTER (name = 'MA_type') AS ma_type,
               max(as_instant) FILTER (name = 'start') AS start_time,
               max(as_instant) FILTER (name = 'end') AS end_time,
               max(as_instant) FILTER (name = 'current_time') AS emitted_at,
               max(as_instant) FILTER (name = 'last_data_time') AS last_data_time,
               max(as_instant) FILTER (name = 'first_in_window') AS first_in_window,
               max(as_instant) FILTER (name = 'last_in_window') AS last_in_window,
               max(as_bigint) FILTER (name = 'real_data_count') AS real_data_count,
               max(as_bigint) FILTER (name = 'filled_data_count') AS filled_data_count,
               max(as_text) FILTER (name = 'real_or_filled') AS real_or_filled,
               max(as_double) FILTER (name = 'vwap_price_per_sec') AS vwap_price_per_sec,
               max(as_bigint) FILTER (name = 'size_per_sec') AS size_per_sec,
               max(as_bigint) FILTER (name = 'volume_till_now') AS volume_till_now,
               max(as_double) FILTER (name = 'yesterday_price') AS yesterday_price,
               max(as_double) FILTER (name = 'price_change_percentage') AS price_change_percentage,
               max(as_double) FILTER (name = 'sum_of_vwap') AS sum_of_vwap,
               max(as_bigint) FILTER (name = 'count_of_vwap') AS count_of_vwap,
               coalesce(max(as_double) FILTER (name = 'sma_value'),
                        max(as_double) FILTER (name = 'sma_5')) AS sma_value,
               coalesce(max(as_bigint) FILTER (name = 'window_data_count'),
                        max(as_bigint) FILTER (name = '5_data_count')) AS window_data_count
        FROM fields
        WHERE topic IN ('bars', 'averages')
        GROUP BY topic, record_id
    ) JOIN messages USING (topic, record_id)
    WHERE symbol IS NOT NULL
),
topic_bars AS (SELECT * FROM published WHERE topic = 'bars'),
topic_averages AS (SELECT * FROM published WHERE topic = 'averages'),
timed_ticks AS (
    SELECT * REPLACE (timezone('UTC', received_at) AS received_at),
           make_timestamp(try_cast(time AS BIGINT)) AS tick_time,
           (tick_time + INTERVAL 8 HOUR)::DATE AS trade_date
    FROM ticks
    WHERE regexp_full_match(time, '[0-9]{16}')
),
usable_ticks AS (SELECT * FROM timed_ticks WHERE symbol IS NOT NULL),
trades AS (SELECT * FROM usable_ticks WHERE type <> 'heartbeat' AND price > 0 AND size > 0),
bar_rows AS (
    SELECT * REPLACE (
               timezone('UTC', start_time) AS start_time,
               timezone('UTC', end_time) AS end_time,
               timezone('UTC', emitted_at) AS emitted_at,
               timezone('UTC', last_data_time) AS last_data_time
           ),
           timezone('Asia/Taipei', start_time)::DATE AS trade_date
    FROM stored_bars
),
keyed_bars AS (SELECT * FROM bar_rows WHERE symbol IS NOT NULL AND start_time IS NOT NULL),
traded_bars AS (
    SELECT *, vwap_price_per_sec AS price
    FROM keyed_bars
    WHERE size_per_sec > 0 AND vwap_price_per_sec > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, start_time ORDER BY bar_id DESC) = 1
),
slot_prices AS (
    SELECT symbol, time_bucket(INTERVAL 5 SECOND, start_time) AS slot, arg_max(price, start_time) AS price
    FROM traded_bars
    GROUP BY ALL
),
slot_returns AS (
    SELECT now.symbol, now.slot, ln(now.price / earlier.price) AS log_return
    FROM slot_prices AS now
    JOIN slot_prices AS earlier
      ON earlier.symbol = now.symbol AND earlier.slot = now.slot - INTERVAL 5 SECOND
),
average_rows AS (
    SELECT * REPLACE (
               timezone('UTC', start_time) AS start_time,
               timezone('UTC', end_time) AS end_time,
               timezone('UTC', emitted_at) AS emitted_at,
               timezone('UTC', first_in_window) AS first_in_window,
               timezone('UTC', last_in_window) AS last_in_window
           ),
           timezone('Asia/Taipei', start_time)::DATE AS trade_date
    FROM stored_averages
),
-- The 30 windows that hold a second: each begins `back` before it and lasts `span`.
window_offsets AS (
    SELECT n || '_MA_data' AS window_type, to_seconds(n) AS span, to_seconds(unnest(range(n))) AS back
    FROM (VALUES (5), (10), (15)) AS horizons(n)
)
