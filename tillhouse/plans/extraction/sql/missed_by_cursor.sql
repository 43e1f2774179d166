-- uses: polled_states
WITH judged AS (
    SELECT *, greatest(TIMESTAMP '2022-01-01', max(update_ts) OVER (
               PARTITION BY feed ORDER BY polled_ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
           )) AS cursor_ts
    FROM polled_states
)
SELECT *, EXISTS (FROM judged AS later
                  WHERE later.feed = missed.feed AND later.object_id = missed.object_id
                    AND later.polled_ts > missed.polled_ts AND later.update_ts > later.cursor_ts) AS superseded
FROM judged AS missed WHERE update_ts IS NULL OR update_ts <= cursor_ts
