SELECT p.transaction_id, p.user_id, p.amount, p.created_at, s.run_date AS snapshot_date,
       s.country AS country_then, s.age AS age_then, u.country AS country_now
FROM {{clean_payments}} p
LEFT JOIN user_snapshots s ON s.user_id = p.user_id AND s.run_date < p.created_at::DATE
LEFT JOIN raw_users u ON u.user_id = p.user_id
QUALIFY row_number() OVER (PARTITION BY p.transaction_id ORDER BY s.run_date DESC) = 1
