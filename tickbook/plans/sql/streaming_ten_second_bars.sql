-- Ten-second bars per symbol over the whole exact mart: rows, priced rows, sum and mean.
WITH t AS (
    SELECT symbol, trade_time,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(price AS DOUBLE) END AS px
    FROM exact_trades
), p AS (SELECT *, CASE WHEN isfinite(px) THEN px END AS v FROM t)
SELECT symbol, make_timestamp((epoch_us(trade_time) // 10000000) * 10000000) AS bucket,
       count(*) AS rows, count(v) AS priced, sum(v) AS price_sum, avg(v) AS price_avg
FROM p GROUP BY 1, 2
