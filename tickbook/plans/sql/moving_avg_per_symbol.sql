-- Each symbol's minute bars with the mean of its own last 60 bars (NaN spreads through the frame).
WITH bars AS (
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
           CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price
    FROM mart_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00'
    GROUP BY 1, 2
)
SELECT symbol, minute, price,
       CASE WHEN bool_or(isnan(price)) OVER w THEN 'NaN'::DOUBLE ELSE avg(price) OVER w END AS ma
FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
