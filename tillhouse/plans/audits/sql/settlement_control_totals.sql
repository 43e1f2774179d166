-- uses: explode_payments, dm_orders, dm_products
SELECT event_ts::DATE AS event_date,
       CASE WHEN order_status IS NULL THEN 'unknown_order'
            WHEN product_id NOT IN (SELECT product_id FROM dm_products) THEN 'unknown_product'
            WHEN arrival > 1 THEN 'repeat' WHEN order_status = 'CANCELLED' THEN 'cancelled' ELSE 'settled' END AS outcome,
       count(*) AS line_count, sum(total_sum)::DECIMAL(29, 5) AS total_sum, sum(bonus_payment)::DECIMAL(29, 5) AS bonus_payment
FROM (SELECT *, row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id, position) AS arrival
      FROM explode_payments)
LEFT JOIN dm_orders USING (order_key)
GROUP BY event_date, outcome
