SELECT *
FROM {{accepted_events}}
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY published_at, topic_partition, topic_offset
) = 1
