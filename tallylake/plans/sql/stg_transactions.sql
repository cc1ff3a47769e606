SELECT p.transaction_id, p.user_id, u.username, u.country, u.age,
       p.* EXCLUDE (transaction_id, user_id),
       p.created_at::DATE::TIMESTAMP AS transaction_date,
       hour(p.created_at)::INT AS hour_of_day,
       dayofweek(p.created_at)::INT AS day_of_week,
       isodow(p.created_at) >= 6 AS is_weekend,
       b.amount_bucket
FROM raw_transactions p
JOIN {{amount_buckets}} b ON p.amount > 0 AND p.amount >= b.low AND p.amount < b.high
LEFT JOIN raw_users u USING (user_id)
