-- uses: current_orders
WITH reached AS (
    SELECT order_key, min(step.status_ts) FILTER (step.status = 'OPEN') AS opened_ts,
           min(step.status_ts) FILTER (step.status = 'COOKING') AS cooking_ts,
           min(step.status_ts) FILTER (step.status = 'DELIVERING') AS delivering_ts,
           min(step.status_ts) FILTER (step.status = 'CLOSED') AS closed_ts,
           min(step.status_ts) FILTER (step.status = 'CANCELLED') AS cancelled_ts
    FROM (SELECT order_key, unnest(statuses) AS step FROM current_orders) GROUP BY order_key
)
SELECT order_key, restaurant_id, final_status, reached.* EXCLUDE (order_key),
       floor((epoch_us(least(closed_ts, cancelled_ts)) - epoch_us(opened_ts)) / 1e6)::BIGINT AS seconds_to_finish
FROM current_orders LEFT JOIN reached USING (order_key)
