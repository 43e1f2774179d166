-- uses: explode_payments, latest_products
SELECT event_id, position, product_id, version AS product_version
FROM explode_payments LEFT JOIN latest_products USING (product_id)
