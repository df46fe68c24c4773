-- Each lake row's own year/month partition keys and yyyymm.
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time,
       coalesce(strftime(make_timestamp(epoch_us(trade_time)), '%Y'), 'unknown_year') AS year,
       coalesce(strftime(make_timestamp(epoch_us(trade_time)), '%m'), 'unknown_month') AS month,
       CAST(year(make_timestamp(epoch_us(trade_time))) * 100 + month(make_timestamp(epoch_us(trade_time))) AS INTEGER) AS yyyymm
FROM lake_trades
