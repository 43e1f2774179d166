-- uses: current_orders
SELECT restaurant_id, order_ts::DATE AS order_date, count(*) AS orders_count, coalesce(sum(cost), 0) AS revenue
FROM current_orders WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL AND order_ts IS NOT NULL GROUP BY ALL
