-- Rows held by each trade store.
SELECT 'mart_trades' AS table_name, count(*) AS row_count FROM mart_trades
UNION ALL SELECT 'exact_trades', count(*) FROM exact_trades
UNION ALL SELECT 'lake_trades', count(*) FROM lake_trades
