-- uses: refreshed_facts
SELECT order_key, product_id, restaurant_id, order_ts::DATE AS settlement_date, count(*) + 1 AS facts,
       sum(total_sum * 0.75 - bonus_payment)::DECIMAL(33, 7) AS overpaid
FROM (FROM refreshed_facts QUALIFY row_number() OVER (PARTITION BY order_key, product_id ORDER BY event_id) > 1)
WHERE final_status = 'CLOSED' GROUP BY ALL
