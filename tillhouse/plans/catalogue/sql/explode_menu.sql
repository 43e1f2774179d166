-- uses: current_menu_items
SELECT restaurant_id, position, update_ts, coalesce(product_id, '') AS product_id,
       coalesce(product_name, '') AS product_name, coalesce(product_price, 0) AS product_price
FROM current_menu_items
