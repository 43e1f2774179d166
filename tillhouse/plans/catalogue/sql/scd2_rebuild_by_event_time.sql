-- uses: menu_items
WITH changes AS (
    SELECT product_id, update_ts, coalesce(product_name, '') AS product_name, coalesce(product_price, 0) AS product_price
    FROM menu_items WHERE product_id IS NOT NULL AND update_ts < TIMESTAMP '2099-12-31'
    QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY polled_ts DESC, restaurant_id DESC, position DESC) = 1
),
opening AS (
    SELECT * FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY update_ts)
    QUALIFY product_name IS DISTINCT FROM lag(product_name) OVER in_time OR product_price <> lag(product_price) OVER in_time
)
SELECT product_id, update_ts AS active_from,
       lead(update_ts, 1, TIMESTAMP '2099-12-31') OVER (PARTITION BY product_id ORDER BY update_ts) AS active_to,
       product_name, product_price
FROM opening
