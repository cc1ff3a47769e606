WITH payments AS {{clean_payments}}
SELECT f.transaction_id, f.user_id, f.amount, f.created_at, c.transaction_id IS NOT NULL AS recovered,
       c.transaction_id AS recovery_transaction_id, c.created_at AS recovered_at
FROM payments f
LEFT JOIN payments c
    ON c.status = 'completed' AND c.user_id = f.user_id AND c.merchant = f.merchant
    AND c.amount = f.amount AND c.currency = f.currency
    AND c.created_at > f.created_at AND c.created_at <= f.created_at + INTERVAL 1 HOUR
WHERE f.status = 'failed'
QUALIFY row_number() OVER (PARTITION BY f.transaction_id ORDER BY c.created_at, c.transaction_id) = 1
