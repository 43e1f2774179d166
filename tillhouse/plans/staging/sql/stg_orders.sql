-- uses: staged_states
SELECT object_id, max(update_ts) AS update_ts, max(run) AS last_run
FROM staged_states WHERE feed = 'order_docs' GROUP BY object_id
