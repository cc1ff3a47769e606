SELECT merchant, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
       count(DISTINCT user_id) AS unique_users,
       count(DISTINCT user_id) FILTER (days_there > 1) AS repeat_users,
       (round(10000 * count(*) FILTER (is_fraud) / count(*)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       (round(10000 * count(*) FILTER (status = 'failed') / count(*)) / 100)::DECIMAL(5, 2)
           AS failed_rate_pct
FROM (
    SELECT *, count(DISTINCT created_at::DATE) OVER (PARTITION BY merchant, user_id) AS days_there
    FROM {{clean_payments}}
    WHERE merchant IS NOT NULL
)
GROUP BY merchant
