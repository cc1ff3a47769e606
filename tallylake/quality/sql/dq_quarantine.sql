SELECT *
FROM (
    SELECT transaction_id, user_id, amount, status, created_at,
           concat_ws(',',
               CASE WHEN amount IS NULL THEN 'null_amount' END,
               CASE WHEN amount <= 0 THEN 'nonpositive_amount' END,
               CASE WHEN user_id NOT IN (SELECT user_id FROM raw_users) THEN 'unknown_user' END,
               CASE WHEN lower(trim(status, ' ')) NOT IN ('completed', 'failed', 'pending')
                    THEN 'bad_status' END
           ) AS reasons,
           copies
    FROM (SELECT *, count(*) AS copies FROM raw_transactions GROUP BY ALL)
)
WHERE reasons <> ''
