SELECT check_name, observed::DECIMAL(22, 2) AS observed, threshold::DECIMAL(22, 2) AS threshold,
       observed <= threshold AS passed
FROM (
    SELECT 'nonpositive_amounts' AS check_name, count(*) FILTER (amount <= 0) AS observed,
           0 AS threshold
    FROM raw_transactions
    UNION ALL
    SELECT 'orphan_transactions', count(*), 0
    FROM raw_transactions ANTI JOIN raw_users USING (user_id)
    UNION ALL
    SELECT 'fraud_rate_pct', round(10000 * count(*) FILTER (is_fraud) / greatest(count(*), 1)) / 100, 10
    FROM raw_transactions
)
