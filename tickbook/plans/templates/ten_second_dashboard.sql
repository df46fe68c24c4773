-- Ten-second dashboard over any table with symbol, price (decimal text), trade_time.
-- Parameters: :table (table or view name), :cutoff (lookback start, inclusive),
-- :last_hour (start of the hour whose trades are counted).
WITH trades AS (
    SELECT symbol, trade_time,
           CASE WHEN price RLIKE r'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z'
                 AND abs(try_cast(price AS DOUBLE)) < double('Infinity') THEN try_cast(price AS DOUBLE) END AS price
    FROM IDENTIFIER(:table)
), bars AS (
    SELECT timestamp_micros(unix_micros(trade_time) - pmod(unix_micros(trade_time), 10000000)) AS minute,
           avg(price) FILTER (WHERE symbol = 'BTCUSDT') AS btc_price,
           avg(price) FILTER (WHERE symbol = 'ETHUSDT') AS eth_price,
           avg(price) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_price
    FROM trades WHERE trade_time >= :cutoff GROUP BY 1
), counts AS (
    SELECT count_if(symbol = 'BTCUSDT') AS btc_count, count_if(symbol = 'ETHUSDT') AS eth_count,
           count_if(symbol = 'XRPUSDT') AS xrp_count
    FROM trades WHERE trade_time >= :last_hour
)
SELECT minute, btc_price, avg(btc_price) OVER recent AS btc_ma, eth_price, avg(eth_price) OVER recent AS eth_ma,
       xrp_price, avg(xrp_price) OVER recent AS xrp_ma,
       btc_price - eth_price AS btc_eth_spread, btc_price - xrp_price AS btc_xrp_spread,
       (SELECT btc_count FROM counts) AS btc_count, (SELECT eth_count FROM counts) AS eth_count,
       (SELECT xrp_count FROM counts) AS xrp_count
FROM bars
WINDOW recent AS (ORDER BY minute ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
ORDER BY minute
