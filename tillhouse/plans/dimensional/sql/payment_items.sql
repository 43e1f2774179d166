-- uses: event_payloads
WITH listed AS (
    SELECT id AS event_id, event_ts, order_key, bonus_user_id, json_extract(payload, '$.product_payments[*]') AS items
    FROM event_payloads WHERE id >= 0 AND event_ts IS NOT NULL AND event_type = 'bonus_transaction'
),
typed AS (
    SELECT event_id, (place - 1)::INT AS position, event_ts, order_key, bonus_user_id,
           coalesce(item ->> '$.product_id', '') AS product_id,
           try_cast(trunc(try_cast(coalesce(item ->> '$.quantity', '0') AS DECIMAL(38, 20))) AS INT) AS count,
           try_cast(coalesce(item ->> '$.price', '0') AS DECIMAL(19, 5)) AS price,
           try_cast(coalesce(item ->> '$.product_cost', '0') AS DECIMAL(19, 5)) AS total_sum,
           try_cast(coalesce(item ->> '$.bonus_payment', '0') AS DECIMAL(19, 5)) AS bonus_payment,
           try_cast(coalesce(item ->> '$.bonus_grant', '0') AS DECIMAL(19, 5)) AS bonus_grant,
           json_type(item) AS item_type
    FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS place FROM listed)
)
SELECT * EXCLUDE (item_type),
       coalesce(item_type = 'OBJECT', false) AND count IS NOT NULL AND price IS NOT NULL AND total_sum IS NOT NULL
           AND bonus_payment IS NOT NULL AND bonus_grant IS NOT NULL AS readable
FROM typed
