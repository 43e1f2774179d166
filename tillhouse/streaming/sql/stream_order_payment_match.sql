-- uses: event_payloads
SELECT DISTINCT order_key, update_ts AS closed_ts, id AS event_id, event_ts
FROM order_docs JOIN event_payloads ON order_key = _id
WHERE final_status = 'CLOSED' AND event_type = 'bonus_transaction'
  AND event_ts BETWEEN update_ts - INTERVAL 2 HOURS AND update_ts + INTERVAL 2 HOURS
