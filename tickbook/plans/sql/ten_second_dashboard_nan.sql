-- Ten-second dashboard in its literal form: a symbol without a priced row in a
-- bucket has price NaN, which makes every average whose frame holds it NaN.
WITH t AS (
    SELECT symbol, trade_time,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(price AS DOUBLE) END AS px
    FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00'
), bars AS (
    SELECT make_timestamp((epoch_us(trade_time) // 10000000) * 10000000) AS minute,
           coalesce(avg(CASE WHEN isfinite(px) THEN px END) FILTER (WHERE symbol = 'BTCUSDT'), 'NaN'::DOUBLE) AS btc_price,
           coalesce(avg(CASE WHEN isfinite(px) THEN px END) FILTER (WHERE symbol = 'ETHUSDT'), 'NaN'::DOUBLE) AS eth_price,
           coalesce(avg(CASE WHEN isfinite(px) THEN px END) FILTER (WHERE symbol = 'XRPUSDT'), 'NaN'::DOUBLE) AS xrp_price
    FROM t GROUP BY 1
), ma AS (
    SELECT *,
           CASE WHEN max(CASE WHEN isnan(btc_price) THEN 1 ELSE 0 END) OVER w = 1 THEN 'NaN'::DOUBLE ELSE avg(btc_price) OVER w END AS btc_ma,
           CASE WHEN max(CASE WHEN isnan(eth_price) THEN 1 ELSE 0 END) OVER w = 1 THEN 'NaN'::DOUBLE ELSE avg(eth_price) OVER w END AS eth_ma,
           CASE WHEN max(CASE WHEN isnan(xrp_price) THEN 1 ELSE 0 END) OVER w = 1 THEN 'NaN'::DOUBLE ELSE avg(xrp_price) OVER w END AS xrp_ma
    FROM bars WINDOW w AS (ORDER BY minute ROWS BETWEEN 119 PRECEDING AND CURRENT ROW)
), c AS (
    SELECT count(*) FILTER (WHERE symbol = 'BTCUSDT') AS btc_count,
           count(*) FILTER (WHERE symbol = 'ETHUSDT') AS eth_count,
           count(*) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_count
    FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 23:00:00+00'
)
SELECT minute, btc_price, btc_ma, eth_price, eth_ma, xrp_price, xrp_ma,
       CASE WHEN isnan(btc_price) OR isnan(eth_price) THEN 'NaN'::DOUBLE ELSE btc_price - eth_price END AS btc_eth_spread,
       CASE WHEN isnan(btc_price) OR isnan(xrp_price) THEN 'NaN'::DOUBLE ELSE btc_price - xrp_price END AS btc_xrp_spread,
       btc_count, eth_count, xrp_count
FROM ma, c ORDER BY minute
