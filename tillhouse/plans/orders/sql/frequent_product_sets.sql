-- uses: current_orders
WITH RECURSIVE bought AS (
    SELECT DISTINCT restaurant_id, order_key, item.id AS product
    FROM (SELECT restaurant_id, order_key, unnest(order_items) AS item FROM current_orders WHERE final_status = 'CLOSED')
    WHERE restaurant_id IS NOT NULL AND product IS NOT NULL
),
totals AS (SELECT restaurant_id, count(DISTINCT order_key) AS all_baskets FROM bought GROUP BY restaurant_id),
contained AS (
    SELECT DISTINCT restaurant_id, order_key, all_baskets, []::VARCHAR[] AS products FROM bought JOIN totals USING (restaurant_id)
    UNION ALL
    SELECT restaurant_id, order_key, all_baskets, list_append(products, product)
    FROM contained JOIN bought USING (restaurant_id, order_key)
    WHERE len(products) = 0 OR (len(products) < 4 AND product > products[-1])
    QUALIFY count(*) OVER (PARTITION BY restaurant_id, products, product) >= greatest(5, 0.02 * all_baskets)
)
SELECT restaurant_id, array_to_string(products, ',') AS product_ids, count(*) AS baskets, count(*) / all_baskets AS support
FROM contained WHERE len(products) > 1 GROUP BY restaurant_id, products, all_baskets
