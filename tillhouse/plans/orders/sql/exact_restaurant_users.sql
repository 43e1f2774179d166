-- uses: current_orders
SELECT ['restaurant_month', 'restaurant', 'month', 'all'][grouping(restaurant_id, month) + 1] AS level,
       restaurant_id, month, count(DISTINCT user_id) AS users
FROM (SELECT *, date_trunc('month', order_ts)::DATE AS month FROM current_orders)
WHERE final_status = 'CLOSED' AND restaurant_id IS NOT NULL AND user_id IS NOT NULL AND order_ts IS NOT NULL
GROUP BY CUBE (restaurant_id, month) HAVING count(*) > 0
