SELECT topic_partition, topic_offset, transaction_id, username, amount, currency, merchant
FROM {{accepted_events}}
WHERE is_fraud
