-- uses: dm_orders
SELECT order_key, restaurant_id, user_id, order_ts FROM dm_orders WHERE order_status = 'CLOSED'
