-- Last-hour counts as one labelled row per asset.
WITH r AS (SELECT symbol FROM exact_trades WHERE trade_time >= TIMESTAMPTZ '2024-02-04 23:00:00+00')
SELECT 'BTC' AS Cryptocurrency, (SELECT count(*) FROM r WHERE symbol = 'BTCUSDT') AS Count
UNION ALL SELECT 'ETH', (SELECT count(*) FROM r WHERE symbol = 'ETHUSDT')
UNION ALL SELECT 'XRP', (SELECT count(*) FROM r WHERE symbol = 'XRPUSDT')
