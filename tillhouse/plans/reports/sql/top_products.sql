-- uses: join_sales_star
WITH sold AS (
    SELECT restaurant_id, date_trunc('month', order_date)::DATE AS month, product_id, product_name,
           sum(count)::BIGINT AS units, sum(total_sum)::DECIMAL(29, 5) AS revenue
    FROM join_sales_star WHERE order_status = 'CLOSED' GROUP BY ALL
)
SELECT restaurant_id, month,
       (row_number() OVER (PARTITION BY restaurant_id, month ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, product_name, units, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY restaurant_id, month), 0)::DOUBLE AS revenue_share
FROM sold QUALIFY place <= 5
