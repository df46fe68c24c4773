-- Exact-mart rows from 2024-02-04 00:00 UTC on.
SELECT symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time, yyyymm
FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 00:00:00+00'
