-- uses: first_lines, dm_orders, latest_products
SELECT order_key, product_id, version AS product_version, count, price, total_sum, bonus_payment, bonus_grant
FROM first_lines JOIN dm_orders USING (order_key) JOIN latest_products USING (product_id)
