-- uses: judged_ranks, stg_ranks_full, saved_cursors
WITH start AS (SELECT cursor_id FROM saved_cursors WHERE workflow_key = 'outbox'),
pending AS (
    SELECT id, event_ts IS NULL OR event_type IS NULL OR event_value IS NULL AS bad FROM outbox WHERE id > (FROM start)
)
SELECT 'ranks' AS load_name, count(*) AS rows_read, count(*) FILTER (bad) AS rows_rejected,
       (SELECT count(*) FROM stg_ranks_full) AS rows_stored, NULL::BIGINT AS last_loaded_id
FROM judged_ranks
UNION ALL
SELECT 'users', count(*), count(*) - count(order_user_id), count(DISTINCT order_user_id), NULL FROM bonus_users
UNION ALL
SELECT 'events', count(*), count(*) FILTER (bad), count(*) FILTER (NOT bad), coalesce(max(id), (FROM start)) FROM pending
