-- uses: settled_sales, first_lines, second_increment_start, dm_restaurants
WITH sales AS (
    SELECT sale.*, unnest(if(event_id < (FROM second_increment_start), [1, 2, 3], [3])) AS attempt
    FROM settled_sales AS sale JOIN first_lines USING (order_key, product_id)
)
SELECT attempt, sale.restaurant_id, arg_max(restaurant_name, version) AS restaurant_name,
       order_ts::DATE AS settlement_date,
       count(DISTINCT order_key) AS orders_count,
       sum(total_sum)::DECIMAL(29, 5) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(29, 5) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(29, 5) AS orders_bonus_granted_sum,
       (sum(total_sum) * 0.25)::DECIMAL(32, 7) AS order_processing_fee,
       (sum(total_sum) * 0.75 - sum(bonus_payment))::DECIMAL(33, 7) AS restaurant_reward_sum
FROM sales AS sale
JOIN dm_restaurants AS seller ON seller.restaurant_id = sale.restaurant_id AND version = restaurant_version
GROUP BY attempt, sale.restaurant_id, settlement_date
