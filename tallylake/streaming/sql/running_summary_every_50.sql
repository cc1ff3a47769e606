WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY published_at, topic_partition, topic_offset) AS seq
    FROM {{accepted_events}}
),
totals AS (
    SELECT stops.seq AS message_no, seen.category, count(*) AS tx_count,
           sum(seen.amount)::DECIMAL(22, 2) AS total_amount,
           count(*) FILTER (seen.is_fraud) AS fraud_count, min(seen.seq) AS first_seen
    FROM numbered stops
    JOIN numbered seen ON seen.seq <= stops.seq
    WHERE stops.seq % 50 = 0
    GROUP BY ALL
)
SELECT message_no, category,
       (row_number() OVER (PARTITION BY message_no ORDER BY tx_count DESC, first_seen))::INT AS place,
       tx_count, total_amount, fraud_count,
       (sum(fraud_count) OVER (PARTITION BY message_no))::BIGINT AS all_fraud
FROM totals
