WITH RECURSIVE backlog AS (SELECT DISTINCT _id, polled_ts, update_ts FROM order_docs),
cursors AS (
    SELECT 0 AS page, NULL::TIMESTAMP AS cursor_before, TIMESTAMP '2022-01-01' AS cursor_after
    UNION ALL
    SELECT page + 1, cursor_after,
           (SELECT max(update_ts) FROM (FROM backlog WHERE update_ts > cursor_after ORDER BY update_ts LIMIT 10000))
    FROM cursors WHERE cursor_after IS NOT NULL
)
SELECT page, cursor_before, cursor_after, count(*) AS rows_read, count(DISTINCT _id) AS documents
FROM cursors JOIN backlog ON update_ts > cursor_before AND update_ts <= cursor_after
GROUP BY ALL
