SELECT grain, currency,
       CASE WHEN grain <> 'currency' THEN date_trunc('month', created_at)::DATE END AS month,
       CASE WHEN grain = 'category' THEN p.category END AS category,
       count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count,
       count(*) FILTER (status = 'failed') AS failed_count,
       count(DISTINCT user_id) AS unique_users
FROM {{clean_payments}} p, (VALUES ('category'), ('month'), ('currency')) AS grains(grain)
GROUP BY ALL
