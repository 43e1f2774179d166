-- uses: menu_items
SELECT restaurant_id, product_id, product_name, product_price, category, update_ts
FROM menu_items WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY restaurant_id, product_id ORDER BY polled_ts DESC, position DESC) = 1
