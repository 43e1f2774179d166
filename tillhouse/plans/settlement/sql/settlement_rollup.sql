-- uses: settlement_report
SELECT ['restaurant_month', 'restaurant', 'month', 'all'][grouping(restaurant_id, month) + 1] AS level,
       restaurant_id, month, sum(orders_count)::BIGINT AS orders_count, sum(orders_total_sum) AS orders_total_sum,
       sum(orders_bonus_payment_sum) AS orders_bonus_payment_sum, sum(order_processing_fee) AS order_processing_fee,
       sum(restaurant_reward_sum) AS restaurant_reward_sum
FROM (SELECT *, date_trunc('month', settlement_date)::DATE AS month FROM settlement_report)
GROUP BY CUBE (restaurant_id, month) HAVING count(*) > 0
