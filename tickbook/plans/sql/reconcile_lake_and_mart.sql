-- Rows per symbol and minute in the lake (with time) and the mart, and their difference.
WITH l AS (
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute, 1 AS lake, 0 AS mart
    FROM lake_trades WHERE trade_time IS NOT NULL
    UNION ALL
    SELECT symbol, make_timestamp((epoch_us(trade_time) // 60000000) * 60000000), 0, 1 FROM mart_trades
)
SELECT symbol, minute, sum(lake)::BIGINT AS lake_rows, sum(mart)::BIGINT AS mart_rows,
       (sum(lake) - sum(mart))::BIGINT AS difference
FROM l GROUP BY symbol, minute
