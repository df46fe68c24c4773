-- One-minute dashboard over any table with symbol, price, trade_time.
-- Parameters: :table (table or view name), :cutoff (lookback start, inclusive).
WITH bars AS (
    SELECT symbol,
           timestamp_micros(unix_micros(trade_time) - pmod(unix_micros(trade_time), 60000000)) AS minute,
           avg(price) AS price
    FROM IDENTIFIER(:table)
    WHERE trade_time >= :cutoff AND symbol IN ('BTCUSDT', 'ETHUSDT', 'XRPUSDT')
    GROUP BY 1, 2
), ma AS (
    SELECT *, avg(price) OVER (PARTITION BY symbol ORDER BY minute
                               ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS ma
    FROM bars
), wide AS (
    SELECT minute,
           first(price) FILTER (WHERE symbol = 'BTCUSDT') AS btc_price,
           first(ma) FILTER (WHERE symbol = 'BTCUSDT') AS btc_ma,
           first(price) FILTER (WHERE symbol = 'ETHUSDT') AS eth_price,
           first(ma) FILTER (WHERE symbol = 'ETHUSDT') AS eth_ma,
           first(price) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_price,
           first(ma) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_ma,
           count(*) AS symbols
    FROM ma GROUP BY minute
)
SELECT minute, btc_price, btc_ma, eth_price, eth_ma, xrp_price, xrp_ma,
       btc_price - eth_price AS btc_eth_spread, btc_price - xrp_price AS btc_xrp_spread
FROM wide WHERE symbols = 3
ORDER BY minute
