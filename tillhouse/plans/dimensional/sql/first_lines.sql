-- uses: explode_payments
SELECT * FROM explode_payments WHERE order_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id, position) = 1
