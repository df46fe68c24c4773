-- Each feed's distinct subscribed symbols: lower-cased, trimmed for topic feeds, empties dropped.
WITH e AS (
    SELECT feed_id, lower(CASE WHEN variant = 'topic' THEN trim(x) ELSE x END) AS symbol
    FROM feed_subscriptions, unnest(string_split(coalesce(symbols, ''), ',')) AS u(x)
), kept AS (SELECT DISTINCT feed_id, symbol FROM e WHERE symbol <> '')
SELECT * FROM kept
UNION ALL
SELECT feed_id, 'btcusdt' FROM feed_subscriptions WHERE feed_id NOT IN (SELECT feed_id FROM kept)
