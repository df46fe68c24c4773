-- Shared-bucket averages with the last-hour counts on every row.
WITH t AS (
    SELECT symbol, trade_time,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(price AS DOUBLE) END AS px
    FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00'
), bars AS (
    SELECT make_timestamp((epoch_us(trade_time) // 10000000) * 10000000) AS minute,
           avg(CASE WHEN isfinite(px) THEN px END) FILTER (WHERE symbol = 'BTCUSDT') AS btc_price,
           avg(CASE WHEN isfinite(px) THEN px END) FILTER (WHERE symbol = 'ETHUSDT') AS eth_price,
           avg(CASE WHEN isfinite(px) THEN px END) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_price
    FROM t GROUP BY 1
), ma AS (
    SELECT *, avg(btc_price) OVER w AS btc_ma, avg(eth_price) OVER w AS eth_ma, avg(xrp_price) OVER w AS xrp_ma
    FROM bars WINDOW w AS (ORDER BY minute ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
), c AS (
    SELECT count(*) FILTER (WHERE symbol = 'BTCUSDT') AS btc_count,
           count(*) FILTER (WHERE symbol = 'ETHUSDT') AS eth_count,
           count(*) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_count
    FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 23:00:00+00'
), dash AS (
    SELECT minute, btc_price, btc_ma, eth_price, eth_ma, xrp_price, xrp_ma,
           btc_price - eth_price AS btc_eth_spread, btc_price - xrp_price AS btc_xrp_spread,
           btc_count, eth_count, xrp_count
    FROM ma, c
)
SELECT minute, btc_price, btc_ma, eth_price, eth_ma, xrp_price, xrp_ma, btc_count, eth_count, xrp_count FROM ma, c
