-- uses: join_sales_star
SELECT restaurant_id, order_date AS settlement_date, count(DISTINCT order_key) AS orders_count
FROM join_sales_star GROUP BY ALL
