SELECT _id AS order_key, min(polled_ts) AS first_polled_ts, if(min(polled_ts) < TIMESTAMP '2024-03-01', 1, 2) AS batch
FROM order_docs GROUP BY _id
