-- uses: refreshed_facts
SELECT restaurant_id, arg_max(restaurant_name, run) AS restaurant_name, order_ts::DATE AS settlement_date,
       count(DISTINCT order_key) AS orders_count,
       sum(total_sum)::DECIMAL(29, 5) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(29, 5) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(29, 5) AS orders_bonus_granted_sum,
       (sum(total_sum) * 0.25)::DECIMAL(32, 7) AS order_processing_fee,
       (sum(total_sum) * 0.75 - sum(bonus_payment))::DECIMAL(33, 7) AS restaurant_reward_sum
FROM refreshed_facts WHERE final_status = 'CLOSED'
GROUP BY restaurant_id, settlement_date
