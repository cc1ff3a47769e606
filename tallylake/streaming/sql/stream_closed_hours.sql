WITH punctual AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, created_at) AS hour
    FROM {{accepted_events}}
    WHERE transaction_id IS NOT NULL
      AND published_at BETWEEN created_at - INTERVAL 1 HOUR AND created_at + INTERVAL 2 HOURS
),
progress AS (SELECT max(published_at) AS read_to FROM topic_messages GROUP BY topic_partition)
SELECT hour, category, count(*) AS tx_count, sum(amount)::DECIMAL(22, 2) AS total_amount,
       count(*) FILTER (is_fraud) AS fraud_count
FROM punctual AS own
WHERE hour + INTERVAL 4 HOURS <= (SELECT min(read_to) FROM progress)
  AND NOT EXISTS (
      FROM punctual AS other
      WHERE other.transaction_id = own.transaction_id
        AND other.published_at >= own.published_at - INTERVAL 3 HOURS
        AND (other.published_at, other.topic_partition, other.topic_offset)
            < (own.published_at, own.topic_partition, own.topic_offset)
  )
GROUP BY hour, category
