SELECT transaction_id, user_id, merchant, amount, created_at,
       lag(transaction_id) OVER alike AS previous_transaction_id,
       lag(created_at) OVER alike AS previous_created_at
FROM {{clean_payments}}
WHERE status = 'completed' AND merchant IS NOT NULL
WINDOW alike AS (
    PARTITION BY user_id, merchant, amount, currency ORDER BY created_at, transaction_id
)
QUALIFY created_at <= previous_created_at + INTERVAL 60 SECONDS
