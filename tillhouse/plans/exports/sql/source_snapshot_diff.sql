-- uses: export_documents, current_restaurant_docs, current_user_docs
WITH exported AS (
    SELECT collection_name, object_id, line_id, doc ->> '$.name' AS export_name, update_ts AS export_update_ts
    FROM export_documents WHERE collection_name IN ('restaurants', 'users') AND object_id IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY collection_name, object_id)
),
polled (collection_name, object_id, polled_ts, feed_name, feed_update_ts) AS (
    SELECT 'restaurants', _id, polled_ts, name, update_ts FROM current_restaurant_docs
    UNION ALL SELECT 'users', _id, polled_ts, name, update_ts FROM current_user_docs
)
SELECT collection_name, object_id,
       CASE WHEN line_id IS NULL THEN 'only_feed' WHEN polled_ts IS NULL THEN 'only_export'
            WHEN feed_name IS DISTINCT FROM export_name OR feed_update_ts IS DISTINCT FROM export_update_ts THEN 'changed'
       END AS difference,
       feed_name, export_name, feed_update_ts, export_update_ts
FROM polled FULL JOIN exported USING (collection_name, object_id) WHERE difference IS NOT NULL
