-- uses: polled_states
SELECT feed AS workflow_key, NULL::BIGINT AS next_id, greatest(max(update_ts), TIMESTAMP '2022-01-01') AS next_ts
FROM (VALUES ('restaurant_docs'), ('user_docs'), ('order_docs')) AS feeds (feed)
LEFT JOIN (FROM polled_states QUALIFY polled_ts = max(polled_ts) OVER (PARTITION BY feed, object_id)) USING (feed)
GROUP BY feed
UNION ALL SELECT 'outbox', greatest(max(id), -1), NULL FROM outbox
