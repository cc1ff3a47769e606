SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour, category, count(*) AS tx_count,
       sum(amount)::DECIMAL(22, 2) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (is_fraud) AS fraud_count
FROM raw_transactions
GROUP BY ALL
