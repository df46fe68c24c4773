-- Minute dashboard in long form: per complete minute and other symbol, its bar,
-- average, the base's bar and average, and the spread.
WITH bars AS (
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
           CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price
    FROM mart_trades
    WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00' AND symbol IN ('BTCUSDT', 'ETHUSDT', 'XRPUSDT')
    GROUP BY 1, 2
), ma AS (
    SELECT *, CASE WHEN bool_or(isnan(price)) OVER w THEN 'NaN'::DOUBLE ELSE avg(price) OVER w END AS ma
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
), complete AS (SELECT minute FROM ma GROUP BY minute HAVING count(*) = 3)
SELECT o.minute, o.symbol, o.price, o.ma, b.price AS base_price, b.ma AS base_ma, b.price - o.price AS spread
FROM ma o JOIN ma b ON o.minute = b.minute AND b.symbol = 'BTCUSDT'
WHERE o.symbol IN ('ETHUSDT', 'XRPUSDT') AND o.minute IN (SELECT minute FROM complete)
