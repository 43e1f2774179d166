-- uses: polled_states
-- The document states that each of two runs reads from a time cursor.
WITH first_run AS (
    SELECT * FROM polled_states WHERE polled_ts < TIMESTAMP '2024-03-01'
    QUALIFY polled_ts = max(polled_ts) OVER (PARTITION BY feed, object_id) AND update_ts > TIMESTAMP '2022-01-01'
)
SELECT *, 1 AS run FROM first_run
UNION ALL
SELECT polled_states.*, 2
FROM polled_states LEFT JOIN (SELECT feed, max(update_ts) AS reached FROM first_run GROUP BY feed) USING (feed)
QUALIFY polled_ts = max(polled_ts) OVER (PARTITION BY feed, object_id)
    AND update_ts > coalesce(reached, TIMESTAMP '2022-01-01')
