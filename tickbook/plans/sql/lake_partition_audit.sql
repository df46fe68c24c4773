-- Lake rows filed under another partition than their own time's month.
WITH k AS (
    SELECT object_name, symbol, price, quantity, make_timestamp(epoch_us(trade_time)) AS trade_time,
           year AS stored_year, month AS stored_month,
           coalesce(strftime(make_timestamp(epoch_us(trade_time)), '%Y'), 'unknown_year') AS expected_year,
           coalesce(strftime(make_timestamp(epoch_us(trade_time)), '%m'), 'unknown_month') AS expected_month
    FROM lake_trades
)
SELECT * FROM k WHERE stored_year IS DISTINCT FROM expected_year OR stored_month IS DISTINCT FROM expected_month
