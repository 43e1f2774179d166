SELECT _id AS object_id, arg_max(update_ts, polled_ts) AS update_ts, max(polled_ts) AS polled_ts
FROM user_docs WHERE user_docs.update_ts > TIMESTAMP '2022-01-01' GROUP BY _id
