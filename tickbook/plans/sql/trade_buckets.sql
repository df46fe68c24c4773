-- Each mart trade with its minute start and 10 s bucket start.
SELECT symbol, make_timestamp(epoch_us(trade_time)) AS trade_time,
       make_timestamp((epoch_us(trade_time) // 60000000) * 60000000) AS minute,
       make_timestamp((epoch_us(trade_time) // 10000000) * 10000000) AS bucket_10s
FROM mart_trades
