SELECT user_id, count(*) AS total_transactions, sum(amount)::DECIMAL(22, 2) AS total_spent,
       max(amount) AS max_transaction, count(*) FILTER (is_fraud) AS fraud_count,
       min(created_at) AS first_transaction_at, max(created_at) AS last_transaction_at,
       last(merchant ORDER BY created_at, transaction_id) AS last_merchant,
       first(category ORDER BY in_category DESC, category) AS top_category
FROM (
    SELECT *, count(category) OVER (PARTITION BY user_id, category) AS in_category
    FROM {{first_deliveries}}
    WHERE amount > 0 AND user_id IS NOT NULL AND created_at IS NOT NULL
)
GROUP BY user_id
