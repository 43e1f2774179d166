SELECT _id AS user_id FROM user_docs GROUP BY _id HAVING min(polled_ts) >= TIMESTAMP '2024-03-01'
