SELECT model, row_count, tx_count, total_amount, fraud_count
FROM (
    SELECT 'stg_transactions' AS model, count(*) AS row_count FROM {{stg_transactions}}
    UNION ALL SELECT 'daily_summary', count(*) FROM {{daily_summary}}
    UNION ALL SELECT 'user_metrics', count(*) FROM {{user_metrics}}
), (
    SELECT count(*) AS tx_count, coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_amount,
           count(*) FILTER (is_fraud) AS fraud_count
    FROM raw_transactions
    WHERE amount > 0
)
