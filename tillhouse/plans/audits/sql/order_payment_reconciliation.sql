-- uses: current_orders, first_lines
SELECT order_key,
       CASE WHEN polled_ts IS NULL THEN 'no_order'
            WHEN paid_total IS NULL THEN if(final_status = 'CLOSED', 'unpaid', NULL)
            WHEN final_status IS DISTINCT FROM 'CLOSED' THEN 'not_closed'
            WHEN cost IS DISTINCT FROM paid_total THEN 'amount_differs' END AS finding,
       restaurant_id, final_status, cost AS order_cost, paid_total
FROM current_orders
FULL JOIN (SELECT order_key, sum(total_sum)::DECIMAL(29, 5) AS paid_total FROM first_lines GROUP BY ALL) USING (order_key)
WHERE finding IS NOT NULL
