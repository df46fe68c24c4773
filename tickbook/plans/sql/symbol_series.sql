-- BTCUSDT trades of the double-price mart, exact symbol match.
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time
FROM mart_trades WHERE symbol = 'BTCUSDT'
