-- The exact mart as stored in monthly partitions: every row, yyyymm from its own time.
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time,
       CAST(year(make_timestamp(epoch_us(trade_time))) * 100 + month(make_timestamp(epoch_us(trade_time))) AS INTEGER) AS yyyymm
FROM exact_trades
