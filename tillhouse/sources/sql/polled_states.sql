SELECT 'order_docs' AS feed, _id AS object_id, polled_ts, update_ts FROM order_docs
UNION SELECT 'restaurant_docs', _id, polled_ts, update_ts FROM restaurant_docs
UNION SELECT 'user_docs', _id, polled_ts, update_ts FROM user_docs
