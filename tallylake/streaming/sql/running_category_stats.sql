SELECT category, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count,
       (sum(tx_count) OVER ())::BIGINT AS all_messages,
       (sum(fraud_count) OVER ())::BIGINT AS all_fraud
FROM {{accepted_events}}
GROUP BY category
