WITH objects AS (SELECT * FROM {{json_objects}} WHERE payload IS NOT NULL),
present AS (
    SELECT topic_partition, topic_offset, entry.key AS field, arg_max(entry.type, entry.id) AS kind
    FROM objects, json_each(payload) entry
    GROUP BY ALL
),
fields AS (
    SELECT topic_partition, topic_offset, published_at::DATE AS publish_date,
           unnest(list_distinct(json_keys(payload) || [
               'transaction_id', 'user_id', 'username', 'country', 'amount', 'currency',
               'category', 'merchant', 'status', 'is_fraud', 'created_at'
           ])) AS field
    FROM objects
)
SELECT publish_date, field,
       CASE WHEN kind IS NULL THEN 'absent'
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages
FROM fields
LEFT JOIN present USING (topic_partition, topic_offset, field)
GROUP BY ALL
