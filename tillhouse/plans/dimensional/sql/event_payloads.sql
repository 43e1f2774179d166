WITH parsed AS (SELECT *, try_cast(event_value AS JSON) AS value FROM outbox)
SELECT * EXCLUDE (value),
       CASE WHEN json_type(value) = 'OBJECT' THEN value END AS payload,
       payload ->> '$.order_id' AS order_key,
       CASE WHEN json_type(payload, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(payload ->> '$.user_id' AS BIGINT) END AS bonus_user_id
FROM parsed
