SELECT created_at::DATE::TIMESTAMP AS transaction_date, category, currency, count(*) AS tx_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount, max(amount) AS max_amount,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(DISTINCT user_id) AS unique_users
FROM {{stream_to_silver}}
GROUP BY ALL
