-- uses: join_sales_star
SELECT restaurant_id, order_date AS settlement_date, sum(total_sum)::DECIMAL(29, 5) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(29, 5) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(29, 5) AS orders_bonus_granted_sum
FROM join_sales_star GROUP BY ALL
