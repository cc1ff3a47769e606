WITH judged AS (
    SELECT letter.topic_partition, letter.topic_offset, msg_key, reject_reason,
           CASE
               WHEN msg_key IS NULL THEN 'no_key'
               WHEN msg_key IN (SELECT transaction_id FROM {{accepted_events}}) THEN 'already_delivered'
               WHEN payment.transaction_id IS NULL THEN 'not_in_source'
               WHEN payment.amount IS NULL OR payment.user_id NOT IN (SELECT user_id FROM raw_users)
                   THEN 'unpublishable'
               WHEN row_number() OVER (
                        PARTITION BY msg_key
                        ORDER BY letter.published_at, letter.topic_partition, letter.topic_offset
                    ) > 1 THEN 'repeat'
               ELSE 'replayed'
           END AS outcome,
           payment.amount, payment.is_fraud
    FROM {{decoded_messages}} AS letter
    JOIN topic_messages USING (topic_partition, topic_offset)
    LEFT JOIN (SELECT DISTINCT * FROM raw_transactions) AS payment ON payment.transaction_id = msg_key
    WHERE reject_reason IS NOT NULL
)
SELECT * REPLACE (
    CASE WHEN outcome = 'replayed' THEN amount END AS amount,
    CASE WHEN outcome = 'replayed' THEN is_fraud END AS is_fraud
)
FROM judged
