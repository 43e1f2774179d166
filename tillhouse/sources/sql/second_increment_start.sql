-- The lowest event id of the second increment.
SELECT coalesce(min(id), 9223372036854775807) AS first_id FROM outbox WHERE event_ts >= TIMESTAMP '2024-03-01'
