-- uses: finished_orders, dm_restaurants, dm_users
SELECT order_key, polled_ts,
       CASE WHEN NOT EXISTS (FROM dm_restaurants AS known WHERE known.restaurant_id = state.restaurant_id) THEN 'restaurant'
            WHEN NOT EXISTS (FROM dm_users AS known WHERE known.user_id = state.user_id) THEN 'user'
            WHEN order_ts IS NULL THEN 'timestamp' END AS reason,
       restaurant_id, user_id, date_text
FROM finished_orders AS state WHERE reason IS NOT NULL
