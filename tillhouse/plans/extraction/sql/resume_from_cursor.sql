-- uses: saved_cursors, polled_states
WITH ids AS (
    SELECT 'bonus_ranks' AS feed, id FROM bonus_ranks
    UNION ALL SELECT 'outbox', id FROM outbox
    UNION ALL SELECT 'product_sales', id FROM outbox WHERE event_type = 'bonus_transaction'
),
times AS (SELECT * FROM polled_states QUALIFY polled_ts = max(polled_ts) OVER (PARTITION BY feed, object_id))
SELECT workflow_key, cursor_id, NULL::TIMESTAMP AS cursor_ts, count(id) AS pending_rows,
       coalesce(max(id), cursor_id) AS next_id, NULL::TIMESTAMP AS next_ts
FROM saved_cursors LEFT JOIN ids ON feed = workflow_key AND id > cursor_id
WHERE workflow_key NOT LIKE '%docs' GROUP BY workflow_key, cursor_id
UNION ALL
SELECT workflow_key, NULL, cursor_ts, count(update_ts), NULL, coalesce(max(update_ts), cursor_ts)
FROM saved_cursors LEFT JOIN times ON feed = workflow_key AND update_ts > cursor_ts
WHERE workflow_key LIKE '%docs' GROUP BY workflow_key, cursor_ts
