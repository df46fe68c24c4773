-- The rewritten lake: every row under its own month.
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time,
       coalesce(strftime(make_timestamp(epoch_us(trade_time)), '%Y'), 'unknown_year') AS year,
       coalesce(strftime(make_timestamp(epoch_us(trade_time)), '%m'), 'unknown_month') AS month
FROM lake_trades
