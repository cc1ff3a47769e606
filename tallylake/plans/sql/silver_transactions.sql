SELECT p.*, u.username, u.country, u.age,
       hour(p.created_at)::INT AS hour_of_day,
       (dayofweek(p.created_at) + 1)::INT AS day_of_week,
       isodow(p.created_at) >= 6 AS is_weekend,
       b.amount_bucket
FROM {{clean_payments}} p
JOIN {{amount_buckets}} b ON p.amount >= b.low AND p.amount < b.high
LEFT JOIN raw_users u USING (user_id)
