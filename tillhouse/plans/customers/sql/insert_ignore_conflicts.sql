SELECT _id AS user_id, login, name, polled_ts
FROM (SELECT * FROM user_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY polled_ts) = 1)
QUALIFY login IS NULL OR row_number() OVER (PARTITION BY login ORDER BY polled_ts, _id) = 1
