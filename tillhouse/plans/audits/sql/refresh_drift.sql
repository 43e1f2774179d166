-- uses: refresh_warehouse, settlement_report
SELECT restaurant_id, settlement_date,
       coalesce(held.orders_count, 0) AS stored_orders, coalesce(held.restaurant_reward_sum, 0) AS stored_reward,
       coalesce(due.orders_count, 0) AS complete_orders, coalesce(due.restaurant_reward_sum, 0) AS complete_reward,
       (complete_reward - stored_reward)::DECIMAL(33, 7) AS underpaid
FROM refresh_warehouse AS held FULL JOIN settlement_report AS due USING (restaurant_id, settlement_date)
WHERE stored_orders <> complete_orders OR underpaid <> 0
