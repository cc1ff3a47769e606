WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER by_time + INTERVAL 30 MINUTES AS opens
    FROM {{on_time_deliveries}}
    WHERE amount > 0 AND user_id IS NOT NULL
    WINDOW by_time AS (PARTITION BY user_id ORDER BY created_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_at) AS session_no
    FROM marked
)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count
FROM numbered
GROUP BY user_id, session_no
