-- uses: payment_items, dm_orders, dm_products
SELECT id AS event_id, -1 AS position, if(payload IS NULL, 'malformed', 'order') AS reason, order_key,
       NULL::VARCHAR AS product_id
FROM event_payloads ANTI JOIN dm_orders USING (order_key)
WHERE id >= 0 AND event_ts IS NOT NULL AND event_value IS NOT NULL AND event_type = 'bonus_transaction'
UNION ALL
SELECT event_id, position, if(readable, 'product', 'bad_item'), order_key, if(readable, product_id, NULL)
FROM payment_items SEMI JOIN dm_orders USING (order_key)
WHERE NOT readable OR product_id NOT IN (SELECT product_id FROM dm_products)
