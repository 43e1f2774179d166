-- uses: menu_items
WITH states AS (
    SELECT *, polled_ts < TIMESTAMP '2024-03-01' AS is_stored FROM menu_items WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, is_stored ORDER BY polled_ts DESC, restaurant_id DESC, position DESC) = 1
)
SELECT product_id, if(held.is_stored, 'changed', 'new') AS change, held.product_name AS old_name,
       incoming.product_name AS new_name, held.product_price AS old_price, incoming.product_price AS new_price
FROM (FROM states WHERE NOT is_stored) AS incoming LEFT JOIN (FROM states WHERE is_stored) AS held USING (product_id)
WHERE held.is_stored IS NULL OR old_name IS DISTINCT FROM new_name OR old_price IS DISTINCT FROM new_price
