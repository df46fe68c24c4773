-- Trades of BTC, ETH and XRP from 2024-02-04 23:00 UTC on.
SELECT count(*) FILTER (WHERE symbol = 'BTCUSDT') AS btc_count,
       count(*) FILTER (WHERE symbol = 'ETHUSDT') AS eth_count,
       count(*) FILTER (WHERE symbol = 'XRPUSDT') AS xrp_count
FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 23:00:00+00'
