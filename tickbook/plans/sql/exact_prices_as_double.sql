-- Exact-mart rows with price and quantity text parsed when it is a finite decimal number.
WITH p AS (
    SELECT *,
           CASE WHEN regexp_full_match(price, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(price AS DOUBLE) END AS pv,
           CASE WHEN regexp_full_match(quantity, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(quantity AS DOUBLE) END AS qv
    FROM exact_trades
)
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time, yyyymm,
       CASE WHEN isfinite(pv) THEN pv END AS price_value, CASE WHEN isfinite(qv) THEN qv END AS quantity_value
FROM p
