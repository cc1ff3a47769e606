WITH payments AS {{clean_payments}},
nearby AS (
    SELECT c.category, d.day, d.day - p.created_at::DATE AS age, p.amount, p.is_fraud
    FROM (SELECT DISTINCT category FROM payments) c
    JOIN {{payment_days}} d ON true
    LEFT JOIN payments p
        ON p.category IS NOT DISTINCT FROM c.category AND d.day - p.created_at::DATE BETWEEN 0 AND 7
)
SELECT category, day, count(*) FILTER (age = 0) AS tx_count,
       sum(if(age = 0, amount, 0))::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (age < 7) AS count_7d,
       sum(if(age < 7, amount, 0))::DECIMAL(22, 2) AS amount_7d,
       count(*) FILTER (age < 7 AND is_fraud) / nullif(count_7d, 0) AS fraud_rate_7d,
       tx_count / nullif(count(*) FILTER (age = 7), 0) AS week_ratio
FROM nearby
GROUP BY category, day
