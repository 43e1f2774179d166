-- uses: finished_orders
SELECT DISTINCT order_ts AS ts, year(order_ts)::INT AS year, month(order_ts)::INT AS month, day(order_ts)::INT AS day,
       order_ts::DATE AS date, strftime(order_ts, '%H:%M:%S') AS time
FROM finished_orders WHERE order_ts IS NOT NULL
