SELECT transaction_id, user_id, username, country, p.* EXCLUDE (transaction_id, user_id)
FROM raw_transactions p
JOIN raw_users USING (user_id)
