SELECT user_id, username, country, tx_count, total_spent
FROM (
    SELECT user_id, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_spent
    FROM raw_transactions
    GROUP BY ALL
)
JOIN raw_users USING (user_id)
QUALIFY row_number() OVER (ORDER BY total_spent DESC NULLS LAST, user_id) <= 5
