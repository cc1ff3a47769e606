SELECT country, CASE WHEN age BETWEEN 18 AND 90 THEN age // 10 * 10 END AS age_decade,
       count(DISTINCT u.user_id) AS user_count, count(DISTINCT p.user_id) AS paying_users,
       count(DISTINCT p.user_id) FILTER (is_fraud) AS fraud_users, count(amount) AS tx_count,
       coalesce(sum(amount), 0)::DECIMAL(22, 2) AS total_spent
FROM raw_users u
LEFT JOIN {{clean_payments}} p ON p.user_id = u.user_id
GROUP BY ALL
