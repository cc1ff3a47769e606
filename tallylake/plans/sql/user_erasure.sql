WITH closed AS (SELECT user_id FROM user_snapshots EXCEPT SELECT user_id FROM raw_users),
stored AS (
    SELECT 'users' AS store, run_date AS day, user_id, NULL::DECIMAL(12, 2) AS amount,
           list_count([username, email, country, age::TEXT]) AS filled
    FROM user_snapshots
    UNION ALL
    SELECT 'messages', published_at::DATE, user_id, amount, list_count([username, country])
    FROM {{accepted_events}}
)
SELECT store, day, count(*) AS row_count, count(closed.user_id) AS erased_rows,
       sum(CASE WHEN closed.user_id IS NULL THEN filled ELSE 0 END)::BIGINT AS personal_values,
       sum(amount)::DECIMAL(22, 2) AS total_amount
FROM stored LEFT JOIN closed ON closed.user_id = stored.user_id
GROUP BY store, day
