-- uses: current_user_docs, current_restaurant_docs, current_orders, stg_bonus_events
WITH documents (load_name, rows_read) AS (
    SELECT 'stg_users', count(*) FROM current_user_docs WHERE update_ts > TIMESTAMP '2022-01-01'
    UNION ALL SELECT 'stg_restaurants', count(*) FROM current_restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01'
    UNION ALL SELECT 'stg_orders', count(*) FROM current_orders WHERE update_ts > TIMESTAMP '2022-01-01'
)
SELECT *, rows_read AS rows_written, 0::BIGINT AS rows_rejected FROM documents
UNION ALL
SELECT 'stg_bonus_events', count(*), count(staged.id), count(*) - count(staged.id)
FROM outbox LEFT JOIN stg_bonus_events AS staged ON staged.id = outbox.id WHERE outbox.id >= 0
