WITH bounds AS (
    SELECT average_id, min(bar.start_time) AS first_bar, max(bar.start_time) AS last_bar
    FROM average_rows AS average
    JOIN keyed_bars AS bar
      ON bar.symbol = average.symbol
     AND bar.start_time >= average.start_time AND bar.start_time < average.end_time
    GROUP BY average_id
),
fillers AS (
    SELECT *, real_data_count + filled_data_count AS bars,
           round(if(count_of_vwap = 0, 0, sum_of_vwap / count_of_vwap)::DECIMAL(38, 8), 2)::DOUBLE AS quotient
    FROM average_rows LEFT JOIN bounds USING (average_id)
)
SELECT average_id, symbol, ma_type, start_time,
       coalesce(sma_5, quotient) AS sma_value,
       coalesce(data_count, bars) AS data_count,
       coalesce(first_in_window, first_bar) AS first_in_window,
       coalesce(last_in_window, last_bar) AS last_in_window,
       (sma_5 IS NULL AND quotient IS NOT NULL)::INTEGER
           + (fillers.data_count IS NULL AND bars IS NOT NULL)::INTEGER
           + (fillers.first_in_window IS NULL AND first_bar IS NOT NULL)::INTEGER
           + (fillers.last_in_window IS NULL AND last_bar IS NOT NULL)::INTEGER AS filled_columns
FROM fillers
