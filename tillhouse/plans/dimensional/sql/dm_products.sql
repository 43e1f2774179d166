-- uses: menu_items, dm_restaurants
WITH tied AS (
    SELECT coalesce(product_id, '') AS product_id, coalesce(product_name, '') AS product_name,
           coalesce(product_price, 0) AS product_price, item.restaurant_id, polled_ts, position, update_ts,
           max(version) AS restaurant_version
    FROM menu_items AS item
    JOIN dm_restaurants AS owner
      ON owner.restaurant_id = item.restaurant_id AND active_from <= update_ts AND update_ts < active_to
    GROUP BY ALL
),
opening AS (
    SELECT * FROM tied
    WINDOW arrival AS (PARTITION BY product_id ORDER BY polled_ts, restaurant_id, position)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER arrival OR product_price <> lag(product_price) OVER arrival
)
SELECT product_id, (row_number() OVER versions)::INT AS version, product_name, product_price, restaurant_id,
       restaurant_version, update_ts AS active_from, lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER versions AS active_to
FROM opening
WINDOW versions AS (PARTITION BY product_id ORDER BY polled_ts, restaurant_id, position)
