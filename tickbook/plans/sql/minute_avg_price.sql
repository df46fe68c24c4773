-- Mean price and trade count per symbol and UTC minute, trades from 2024-02-04 00:00 UTC on.
SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price, count(*) AS trades
FROM mart_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00'
GROUP BY 1, 2
