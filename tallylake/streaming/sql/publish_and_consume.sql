SELECT category, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count, fraud_count AS alerts_stored
FROM {{publishable_payments}}
WHERE amount IS NOT NULL
GROUP BY category
