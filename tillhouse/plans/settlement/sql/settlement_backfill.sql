-- uses: settlement_report
SELECT * EXCLUDE (fee) REPLACE (
    fee::DECIMAL(32, 7) AS order_processing_fee,
    (orders_total_sum - orders_bonus_payment_sum - fee)::DECIMAL(33, 7) AS restaurant_reward_sum)
FROM (SELECT *, orders_total_sum * if(settlement_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29', 0.20, 0.25) AS fee
      FROM settlement_report)
