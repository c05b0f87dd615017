WITH dated AS (
    SELECT *, date_trunc('month', min(paid_at) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM payments
    WHERE declined = 0 AND user_id IS NOT NULL AND paid_at IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_users FROM dated GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, paid_at::DATE)::INTEGER AS months_since, cohort_users,
       count(DISTINCT user_id) AS active_users, count(DISTINCT user_id) / cohort_users AS retention,
       sum(amount)::DOUBLE AS total_sales
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY 1, 2, 3
