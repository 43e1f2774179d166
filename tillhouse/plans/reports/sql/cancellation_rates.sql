-- uses: dm_orders, fct_product_sales
SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month, count(DISTINCT order_key) AS orders_count,
       count(DISTINCT order_key) FILTER (cancelled) AS cancelled_count, cancelled_count / orders_count AS cancellation_rate,
       count(DISTINCT order_key) FILTER (cancelled AND product_id IS NOT NULL) AS cancelled_paid_count,
       coalesce(sum(total_sum) FILTER (cancelled), 0)::DECIMAL(29, 5) AS cancelled_total_sum,
       coalesce(sum(bonus_payment) FILTER (cancelled), 0)::DECIMAL(29, 5) AS cancelled_bonus_payment
FROM (SELECT *, order_status = 'CANCELLED' AS cancelled FROM dm_orders) LEFT JOIN fct_product_sales USING (order_key)
GROUP BY restaurant_id, month
