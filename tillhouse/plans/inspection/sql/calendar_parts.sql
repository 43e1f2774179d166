-- uses: filter_final_orders, order_states
SELECT order_key, polled_ts, order_ts, year(order_ts)::INT AS year, month(order_ts)::INT AS month,
       day(order_ts)::INT AS day, order_ts::DATE AS date, strftime(order_ts, '%H:%M:%S') AS time
FROM filter_final_orders JOIN order_states USING (order_key, polled_ts) WHERE date_text <> ''
