-- uses: settlement_report
WITH medians AS (
    SELECT restaurant_id, list_sort(list(orders_total_sum))[(count(*) + 1) // 2] AS median_total
    FROM settlement_report GROUP BY restaurant_id HAVING count(*) >= 14
),
spreads AS (
    SELECT restaurant_id, median_total,
           list_sort(list(abs(orders_total_sum - median_total)))[(count(*) + 1) // 2]::DECIMAL(29, 5) AS median_deviation
    FROM settlement_report JOIN medians USING (restaurant_id) GROUP BY restaurant_id, median_total
)
SELECT restaurant_id, settlement_date, orders_total_sum, median_total, median_deviation
FROM settlement_report JOIN spreads USING (restaurant_id)
WHERE median_deviation > 0 AND abs(orders_total_sum - median_total) > 5 * median_deviation
