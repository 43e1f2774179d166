-- uses: dm_orders, fct_product_sales
WITH statuses AS (
    SELECT _id AS order_key, arg_max(final_status, polled_ts) AS current_status
    FROM order_docs WHERE final_status IN ('CLOSED', 'CANCELLED') GROUP BY _id
),
rewards AS (SELECT order_key, sum(total_sum * 0.75 - bonus_payment) AS reward FROM fct_product_sales GROUP BY order_key)
SELECT order_key, restaurant_id, order_ts::DATE AS settlement_date, order_status AS loaded_status, current_status,
       (coalesce(reward, 0) * if(current_status = 'CLOSED', 1, -1))::DECIMAL(33, 7) AS reward_correction
FROM dm_orders JOIN statuses USING (order_key) LEFT JOIN rewards USING (order_key) WHERE current_status <> order_status
