WITH opening AS (
    SELECT * FROM user_docs WHERE update_ts IS NOT NULL
    QUALIFY [login, name, phone] IS DISTINCT FROM lag([login, name, phone]) OVER (PARTITION BY _id ORDER BY polled_ts)
)
SELECT _id AS user_id, (row_number() OVER arrival)::INT AS version, login, name, phone, update_ts AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER arrival AS active_to, lead(_id) OVER arrival IS NULL AS is_current
FROM opening
WINDOW arrival AS (PARTITION BY _id ORDER BY polled_ts)
