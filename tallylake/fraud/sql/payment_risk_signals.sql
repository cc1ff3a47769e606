SELECT transaction_id, count(*) OVER last_day AS user_count_24h,
       coalesce(sum(amount) OVER last_day, 0)::DECIMAL(22, 2) AS user_amount_24h,
       max(created_at) OVER user_past AS previous_created_at,
       CASE WHEN merchant IS NOT NULL
            THEN rank() OVER (PARTITION BY user_id, merchant ORDER BY created_at) = 1
       END AS new_merchant,
       CASE WHEN merchant IS NOT NULL THEN rank() OVER through_today - 1 END AS merchant_prior_count,
       CASE WHEN merchant IS NOT NULL
            THEN sum(is_fraud::INT) OVER through_today - sum(is_fraud::INT) OVER today
       END::BIGINT AS merchant_prior_fraud
FROM {{clean_payments}}
WINDOW
    last_day AS (
        PARTITION BY user_id ORDER BY created_at
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ),
    user_past AS (
        PARTITION BY user_id ORDER BY created_at
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    ),
    through_today AS (PARTITION BY merchant ORDER BY created_at::DATE),
    today AS (PARTITION BY merchant, created_at::DATE)
