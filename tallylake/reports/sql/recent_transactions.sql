SELECT transaction_id, username, amount, currency, category, merchant, is_fraud, created_at
FROM raw_transactions
JOIN (SELECT user_id, username FROM raw_users) USING (user_id)
QUALIFY row_number() OVER (ORDER BY created_at DESC, transaction_id) <= 10
