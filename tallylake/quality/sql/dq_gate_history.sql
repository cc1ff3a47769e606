WITH runs AS (
    SELECT unnest(generate_series(min(created_at)::DATE + 1, max(created_at)::DATE, INTERVAL 1 DAY))
               + INTERVAL 6 HOURS AS run_time
    FROM raw_transactions
),
seen AS (
    SELECT run_time::DATE AS run_date, t.*, t.created_at >= run_time - INTERVAL 25 HOURS AS is_recent,
           t.user_id NOT IN (SELECT user_id FROM raw_users) AS is_orphan
    FROM runs
    JOIN raw_transactions t ON t.created_at <= run_time
)
SELECT run_date, count(*) AS row_count,
       count(*) FILTER (amount <= 0) AS nonpositive_amounts,
       count(*) FILTER (is_orphan) AS orphan_transactions,
       (round(10000 * count(*) FILTER (is_fraud) / count(*)) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       count(*) FILTER (is_recent) AS recent_count,
       (round(10000 * count(*) FILTER (is_fraud AND is_recent) / greatest(recent_count, 1))
           / 100)::DECIMAL(5, 2) AS recent_fraud_rate_pct,
       recent_count > 0 AS fresh,
       nonpositive_amounts = 0 AND orphan_transactions = 0 AND fraud_rate_pct <= 10 AS gate_passed
FROM seen
GROUP BY run_date
