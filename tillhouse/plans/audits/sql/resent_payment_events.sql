-- uses: explode_payments
WITH sent AS (
    SELECT event_id, order_key, sum(total_sum) AS total,
           list_sort(list((product_id, count, price, total_sum, bonus_payment, bonus_grant))) AS lines
    FROM explode_payments WHERE order_key IS NOT NULL GROUP BY ALL
)
SELECT event_id, order_key, first(event_id) OVER resends AS first_event_id, lines = first(lines) OVER resends AS same_lines,
       (total - first(total) OVER resends)::DECIMAL(29, 5) AS total_difference
FROM sent
WINDOW resends AS (PARTITION BY order_key ORDER BY event_id)
QUALIFY event_id > first_event_id
