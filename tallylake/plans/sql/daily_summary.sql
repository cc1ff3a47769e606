WITH sums AS (
    SELECT transaction_date, category, currency,
           count(*) AS n, sum(cents) AS s, sum(cents * cents) AS q,
           min(amount) AS min_amount, max(amount) AS max_amount,
           count(*) FILTER (is_fraud) AS fraud_count,
           count(*) FILTER (status = 'failed') AS failed_count,
           count(DISTINCT user_id) AS unique_users
    FROM (SELECT *, (amount * 100)::HUGEINT AS cents FROM {{stg_transactions}})
    GROUP BY ALL
)
SELECT transaction_date, category, currency, n AS tx_count,
       (s * 0.01)::DECIMAL(22, 2) AS total_amount,
       ((2 * s + n) // (2 * n) * 0.01)::DECIMAL(12, 2) AS avg_amount,
       min_amount, max_amount,
       (round(sqrt((n * q - s * s) / nullif(n * (n - 1), 0)))::BIGINT * 0.01)::DECIMAL(12, 2)
           AS stddev_amount,
       fraud_count,
       (round(10000 * fraud_count / n) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       failed_count, unique_users
FROM sums
