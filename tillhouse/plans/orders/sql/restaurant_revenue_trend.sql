-- uses: daily_revenue
WITH calendar AS (
    SELECT restaurant_id, unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
    FROM daily_revenue GROUP BY restaurant_id
),
weekly AS (
    SELECT restaurant_id, order_date, coalesce(orders_count, 0) AS orders_count, coalesce(revenue, 0)::DECIMAL(29, 5) AS revenue,
           coalesce(sum(revenue) OVER (PARTITION BY restaurant_id ORDER BY order_date ROWS 6 PRECEDING), 0)::DECIMAL(29, 5)
               AS revenue_7d
    FROM calendar LEFT JOIN daily_revenue USING (restaurant_id, order_date)
)
SELECT *, revenue_7d::DOUBLE / nullif(lag(revenue_7d, 7) OVER (PARTITION BY restaurant_id ORDER BY order_date), 0)::DOUBLE - 1
              AS growth
FROM weekly
