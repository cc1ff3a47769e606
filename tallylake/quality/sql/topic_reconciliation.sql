SELECT *
FROM (
    SELECT transaction_id,
           CASE
               WHEN s.transaction_id IS NULL THEN 'not_in_source'
               WHEN m.transaction_id IS NULL THEN CASE
                   WHEN s.created_at >= DATE '2025-03-04'
                       AND s.user_id IN (SELECT user_id FROM raw_users) THEN 'not_published' END
               WHEN s.amount IS DISTINCT FROM m.amount OR s.status IS DISTINCT FROM m.status
                   OR s.is_fraud <> m.is_fraud THEN 'differs'
           END AS finding,
           s.amount AS source_amount, m.amount AS message_amount,
           s.status AS source_status, m.status AS message_status,
           s.is_fraud AS source_is_fraud, m.is_fraud AS message_is_fraud
    FROM (SELECT DISTINCT * FROM raw_transactions) s
    FULL JOIN {{first_deliveries}} m USING (transaction_id)
)
WHERE finding IS NOT NULL
