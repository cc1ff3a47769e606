WITH payments AS {{on_time_deliveries}}
SELECT p.transaction_id, p.user_id, p.merchant, p.amount, p.created_at, count(*) AS alerts,
       max(a.created_at) AS last_alert_at
FROM payments p
JOIN payments a
    ON a.user_id = p.user_id AND a.created_at < p.created_at
    AND p.created_at <= a.created_at + INTERVAL 1 HOUR
WHERE a.is_fraud AND NOT p.is_fraud
GROUP BY ALL
