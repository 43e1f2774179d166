-- uses: saved_cursors, current_restaurant_docs
SELECT update_ts, _id AS object_id, name FROM current_restaurant_docs
WHERE update_ts > (SELECT cursor_ts FROM saved_cursors WHERE workflow_key = 'restaurant_docs')
ORDER BY update_ts, object_id
