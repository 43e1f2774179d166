-- uses: polled_states, finished_orders, first_lines, dm_products
WITH known AS (
    SELECT feed, object_id, min(polled_ts) < TIMESTAMP '2024-03-01' AS early
    FROM polled_states WHERE update_ts > TIMESTAMP '2022-01-01' GROUP BY ALL
),
judged AS (
    SELECT order_key, polled_ts, final_status,
           CASE WHEN r.early IS NOT TRUE THEN 'restaurant' WHEN u.early IS NOT TRUE THEN 'user'
                WHEN order_ts IS NULL THEN 'timestamp' END AS reason,
           r.early IS NOT NULL AND u.early IS NOT NULL AND order_ts IS NOT NULL AS resolves
    FROM finished_orders
    LEFT JOIN known AS r ON r.feed = 'restaurant_docs' AND r.object_id = restaurant_id
    LEFT JOIN known AS u ON u.feed = 'user_docs' AND u.object_id = user_id
    WHERE polled_ts < TIMESTAMP '2024-03-01'
),
missed AS (
    SELECT order_key, arg_min(reason, polled_ts) AS first_reason, bool_or(resolves) AS recovered,
           arg_min(final_status, polled_ts) FILTER (resolves) AS order_status
    FROM judged GROUP BY order_key HAVING count(reason) = count(*)
),
sales AS (SELECT * FROM first_lines SEMI JOIN dm_products USING (product_id))
SELECT missed.*, count(product_id) AS fact_count, coalesce(sum(total_sum), 0)::DECIMAL(29, 5) AS total_sum
FROM missed LEFT JOIN sales ON sales.order_key = if(recovered, missed.order_key, NULL)
GROUP BY ALL
