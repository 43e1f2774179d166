-- uses: explode_payments, menu_items
SELECT event_id, line.position, order_key, product_id, price AS charged_price, product_price AS menu_price,
       ((price - product_price) * count)::DECIMAL(31, 5) AS overcharge
FROM explode_payments AS line JOIN menu_items AS item USING (product_id)
WHERE product_price IS NOT NULL AND update_ts <= event_ts
QUALIFY price <> product_price AND 1 = row_number() OVER (
    PARTITION BY event_id, line.position ORDER BY update_ts DESC, polled_ts DESC, restaurant_id DESC, item.position DESC)
