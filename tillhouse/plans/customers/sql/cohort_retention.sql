-- uses: current_orders
WITH placed AS (
    SELECT user_id, cost, date_trunc('week', order_ts)::DATE AS week, min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM current_orders WHERE final_status = 'CLOSED' AND user_id IS NOT NULL AND order_ts IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM placed GROUP BY cohort_week)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_users, count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) / cohort_users AS retention, coalesce(sum(cost), 0)::DECIMAL(29, 5) AS revenue
FROM placed JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, cohort_users
