-- One-minute bars per symbol over the whole mart: count, price sum and mean.
SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute, count(*) AS trades,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE sum(price) END AS price_sum,
       CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE avg(price) END AS price_avg
FROM mart_trades GROUP BY 1, 2
