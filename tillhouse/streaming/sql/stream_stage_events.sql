SELECT * FROM outbox WHERE event_ts IS NOT NULL AND event_type IS NOT NULL AND event_value IS NOT NULL
