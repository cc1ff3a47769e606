SELECT transaction_id, user_id, created_at, count(*) OVER span AS span_count,
       (sum(amount) OVER span)::DECIMAL(22, 2) AS span_amount,
       count(*) FILTER (status = 'failed') OVER span AS span_failed
FROM {{clean_payments}}
WINDOW span AS (
    PARTITION BY user_id ORDER BY epoch_us(created_at)
    RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW
)
QUALIFY span_count >= 5
