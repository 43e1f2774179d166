-- uses: settled_sales, first_lines, second_increment_start
WITH sales AS (
    SELECT sale.*, sale.total_sum * 0.75 - sale.bonus_payment AS reward, event_id < (FROM second_increment_start) AS early
    FROM settled_sales AS sale JOIN first_lines USING (order_key, product_id)
)
SELECT restaurant_id, order_ts::DATE AS settlement_date, if(bool_or(early), 'update', 'insert') AS change,
       nullif(count(DISTINCT order_key) FILTER (early), 0) AS old_orders_count,
       count(DISTINCT order_key) AS new_orders_count,
       (sum(reward) FILTER (early))::DECIMAL(33, 7) AS old_reward,
       sum(reward)::DECIMAL(33, 7) AS new_reward,
       (sum(reward) FILTER (NOT early))::DECIMAL(33, 7) AS reward_delta
FROM sales GROUP BY restaurant_id, settlement_date HAVING NOT bool_and(early)
