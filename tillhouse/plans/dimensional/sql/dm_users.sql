SELECT _id AS user_id, coalesce(login, '') AS user_login, coalesce(name, '') AS user_name
FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY polled_ts) = 1
