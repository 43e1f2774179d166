-- uses: settled_sales
SELECT order_key, restaurant_id, order_ts::DATE AS settlement_date, sum(sale.total_sum)::DECIMAL(29, 5) AS total_sum,
       sum(sale.total_sum * 0.25)::DECIMAL(33, 7) AS fee, sum(sale.total_sum * 0.75 - bonus_payment)::DECIMAL(33, 7) AS reward
FROM settled_sales AS sale GROUP BY order_key, restaurant_id, settlement_date
