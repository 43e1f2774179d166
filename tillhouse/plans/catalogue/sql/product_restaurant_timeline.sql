-- uses: dm_restaurants, dm_products
SELECT product_id, p.version AS product_version, r.version AS restaurant_version, restaurant_id, restaurant_name,
       product_name, product_price, greatest(p.active_from, r.active_from) AS valid_from,
       least(p.active_to, r.active_to) AS valid_to
FROM dm_products AS p JOIN dm_restaurants AS r USING (restaurant_id) WHERE valid_from < valid_to
