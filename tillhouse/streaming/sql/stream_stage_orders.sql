SELECT _id AS object_id, update_ts, polled_ts, final_status FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01'
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY polled_ts DESC) = 1
