-- Every minute where BTCUSDT has a bar, with ETH and XRP bars and averages where present.
WITH bars AS (
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
           CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price
    FROM mart_trades
    WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00' AND symbol IN ('BTCUSDT', 'ETHUSDT', 'XRPUSDT')
    GROUP BY 1, 2
), ma AS (
    SELECT *, CASE WHEN bool_or(isnan(price)) OVER w THEN 'NaN'::DOUBLE ELSE avg(price) OVER w END AS ma
    FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY minute ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
), b AS (SELECT * FROM ma WHERE symbol = 'BTCUSDT'),
   e AS (SELECT * FROM ma WHERE symbol = 'ETHUSDT'),
   x AS (SELECT * FROM ma WHERE symbol = 'XRPUSDT')
SELECT b.minute, b.price AS btc_price, b.ma AS btc_ma, e.price AS eth_price, e.ma AS eth_ma,
       x.price AS xrp_price, x.ma AS xrp_ma
FROM b LEFT JOIN e ON b.minute = e.minute LEFT JOIN x ON b.minute = x.minute
