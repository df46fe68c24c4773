-- BTC bar minus each other symbol's bar, per minute where both have one.
WITH bars AS (
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
           CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price
    FROM mart_trades
    WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00' AND symbol IN ('BTCUSDT', 'ETHUSDT', 'XRPUSDT')
    GROUP BY 1, 2
)
SELECT o.minute, o.symbol AS other_symbol, b.price AS base_price, o.price AS other_price, b.price - o.price AS spread
FROM bars b JOIN bars o ON b.minute = o.minute
WHERE b.symbol = 'BTCUSDT' AND o.symbol IN ('ETHUSDT', 'XRPUSDT')
