-- uses: event_payloads
SELECT time_bucket(INTERVAL 15 MINUTES, event_ts) AS window_start, event_type, count(*) AS events,
       count(*) - count(payload) AS malformed, max(id) AS max_id
FROM event_payloads WHERE event_ts IS NOT NULL GROUP BY ALL
