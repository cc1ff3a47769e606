SELECT category, amount_bucket, count(*) AS count,
       (((sum(amount) * 200)::HUGEINT + count(*)) // (2 * count(*)) * 0.01)::DECIMAL(12, 2)
           AS avg_amount,
       count(*) FILTER (is_fraud) AS fraud_count
FROM {{silver_transactions}}
GROUP BY category, amount_bucket
