-- uses: fct_product_sales, dm_orders, latest_restaurants, latest_products, dm_users
SELECT order_key, product_id, order_ts::DATE AS order_date, order_status, dm_orders.restaurant_id, restaurant_name, user_id,
       user_login, product_name, count, total_sum, bonus_payment, bonus_grant
FROM fct_product_sales JOIN dm_orders USING (order_key) JOIN latest_restaurants USING (restaurant_id)
JOIN dm_users USING (user_id) JOIN latest_products USING (product_id)
