-- uses: current_orders, dm_users
SELECT order_key, user_id, user_login FROM current_orders LEFT JOIN dm_users USING (user_id)
