SELECT _id AS order_key, polled_ts, date AS date_text FROM order_docs WHERE length(date) > 0
