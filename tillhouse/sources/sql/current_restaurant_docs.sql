SELECT * FROM restaurant_docs QUALIFY row_number() OVER (PARTITION BY _id ORDER BY polled_ts DESC) = 1
