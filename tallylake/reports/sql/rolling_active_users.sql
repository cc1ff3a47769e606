WITH visits AS (
    SELECT DISTINCT user_id, created_at::DATE AS paid_on,
           min(created_at::DATE) OVER (PARTITION BY user_id) AS first_paid_on
    FROM {{clean_payments}}
)
SELECT day,
       count(DISTINCT user_id) FILTER (first_paid_on = day) AS new_users,
       count(DISTINCT user_id) FILTER (paid_on = day) AS users_1d,
       count(DISTINCT user_id) FILTER (paid_on > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d
FROM {{payment_days}}
LEFT JOIN visits ON paid_on BETWEEN day - 29 AND day
GROUP BY day
