-- uses: finished_orders, latest_restaurants, dm_users
SELECT order_key, final_status AS order_status, restaurant_id, version AS restaurant_version, user_id, order_ts
FROM finished_orders JOIN latest_restaurants USING (restaurant_id) JOIN dm_users USING (user_id)
WHERE order_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY polled_ts) = 1
