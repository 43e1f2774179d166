-- uses: current_orders, dm_restaurants
SELECT order_key, placed.restaurant_id, order_ts, version AS restaurant_version, restaurant_name
FROM current_orders AS placed
LEFT JOIN dm_restaurants AS seller
  ON seller.restaurant_id = placed.restaurant_id AND active_from <= order_ts AND order_ts < active_to
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY version DESC) = 1
