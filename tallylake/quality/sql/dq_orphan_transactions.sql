SELECT *
FROM (
    SELECT user_id, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
           min(created_at) AS first_transaction_at, max(created_at) AS last_transaction_at
    FROM raw_transactions ANTI JOIN raw_users USING (user_id)
    GROUP BY user_id
)
LEFT JOIN (
    SELECT DISTINCT ON (user_id) user_id, run_date AS last_seen_on, username AS last_username
    FROM user_snapshots
    ORDER BY run_date DESC
) USING (user_id)
