WITH staged AS (
    SELECT *, (amount * 100)::HUGEINT AS cents FROM {{stg_transactions}}
),
favourites AS (
    SELECT user_id, category AS top_category
    FROM staged
    WHERE category IS NOT NULL
    GROUP BY user_id, category
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, category) = 1
),
sums AS (
    SELECT user_id, username, country, age,
           count(*) AS n, sum(cents) AS s, sum(cents * cents) AS q, max(amount) AS largest,
           count(*) FILTER (is_fraud) AS fraud_count, count(*) FILTER (is_weekend) AS weekends,
           min(created_at) AS earliest, max(created_at) AS latest
    FROM staged
    GROUP BY ALL
)
SELECT user_id, username, country, age, n AS total_transactions,
       (s * 0.01)::DECIMAL(22, 2) AS total_spent,
       ((2 * s + n) // (2 * n) * 0.01)::DECIMAL(12, 2) AS avg_transaction,
       largest AS max_transaction,
       (round(sqrt((n * q - s * s) / nullif(n * (n - 1), 0)))::BIGINT * 0.01)::DECIMAL(12, 2)
           AS stddev_amount,
       fraud_count, earliest AS first_transaction_at, latest AS last_transaction_at, top_category,
       (round(10000 * weekends / n) / 100)::DECIMAL(5, 2) AS weekend_tx_pct,
       coalesce(s / n > (SELECT avg(cents) + 2 * stddev_samp(cents) FROM staged), false)
           AS is_high_value_user
FROM sums
LEFT JOIN favourites USING (user_id)
