-- The double-price mart as stored in the symbol layout: every row unchanged.
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time FROM mart_trades
