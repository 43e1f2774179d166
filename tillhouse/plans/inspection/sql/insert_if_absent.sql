-- uses: menu_items
SELECT product_id, restaurant_id, product_name, product_price, polled_ts FROM menu_items WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY polled_ts, restaurant_id, position) = 1
