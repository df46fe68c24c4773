-- Per symbol and minute bar (24 h lookback from 2024-02-05 00:00 UTC): the 60-bar
-- moving average, the bars in its frame, and the minutes the frame spans.
WITH bars AS (
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
           CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price
    FROM mart_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00'
    GROUP BY 1, 2
)
SELECT symbol, minute,
       CASE WHEN bool_or(isnan(price)) OVER w THEN 'NaN'::DOUBLE ELSE avg(price) OVER w END AS ma,
       count(*) OVER w AS bars,
       CAST((epoch(minute) - epoch(min(minute) OVER w)) / 60 + 1 AS BIGINT) AS span_minutes
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
