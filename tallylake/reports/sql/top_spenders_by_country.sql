WITH spending AS (
    SELECT date_trunc('month', p.created_at)::DATE AS month, country, user_id, username,
           count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_spent
    FROM {{clean_payments}} p
    JOIN raw_users USING (user_id)
    GROUP BY ALL
)
SELECT month, country,
       (row_number() OVER (PARTITION BY month, country ORDER BY total_spent DESC, user_id))::INT
           AS place,
       user_id, username, tx_count, total_spent,
       total_spent::DOUBLE / sum(total_spent) OVER (PARTITION BY month, country) AS spend_share
FROM spending
QUALIFY place <= 5
