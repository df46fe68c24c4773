-- Per feed: frames, distinct non-null frame texts, and frames that repeat an earlier text.
WITH t AS (SELECT feed_id, value, count(*) AS n FROM raw_frames WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT f.feed_id, f.frames, coalesce(t.distinct_texts, 0) AS distinct_texts, coalesce(t.repeats, 0)::BIGINT AS repeats
FROM (SELECT feed_id, count(*) AS frames FROM raw_frames GROUP BY 1) f
LEFT JOIN (SELECT feed_id, count(*) AS distinct_texts, sum(n - 1) AS repeats FROM t GROUP BY 1) t USING (feed_id)
