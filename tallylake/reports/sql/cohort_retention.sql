WITH members AS (
    SELECT user_id, date_trunc('month', created_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM raw_users
)
SELECT cohort_month, datediff('month', cohort_month, created_at::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT user_id) AS active_users,
       (round(10000 * active_users / cohort_size) / 100)::DECIMAL(5, 2) AS retention_pct,
       sum(amount)::DECIMAL(22, 2) AS total_spent
FROM {{clean_payments}}
JOIN members USING (user_id)
GROUP BY cohort_month, months_since, cohort_size
