SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS hour, count(*) AS tx_count,
       sum(amount)::DECIMAL(22, 2) AS volume
FROM raw_transactions
WHERE created_at > TIMESTAMP '2025-03-31 06:00:00'
GROUP BY ALL
