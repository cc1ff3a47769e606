SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS tx_count,
       count(*) FILTER (is_fraud) AS fraud_count,
       (round(10000 * fraud_count / tx_count) / 100)::DECIMAL(5, 2) AS fraud_rate_pct,
       fraud_rate_pct > 10 AS breached
FROM (
    SELECT is_fraud,
           time_bucket(INTERVAL 15 MINUTES, published_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM {{accepted_events}}
)
GROUP BY window_start
