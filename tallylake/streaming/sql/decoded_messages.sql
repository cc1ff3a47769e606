WITH judged AS (
    SELECT *,
           CASE
               WHEN json_type(payload, 'amount') IS NULL THEN 0
               WHEN json_type(payload, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   OR regexp_full_match(payload ->> 'amount', '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                   THEN try_cast(payload ->> 'amount' AS DECIMAL(12, 2))
           END::DECIMAL(12, 2) AS parsed_amount,
           CASE WHEN payload IS NULL THEN 'malformed' WHEN parsed_amount IS NULL THEN 'bad_amount' END
               AS reject_reason,
           CASE WHEN reject_reason IS NULL THEN payload END AS body
    FROM {{json_objects}}
)
SELECT published_at, topic_partition, topic_offset, reject_reason,
       body ->> 'transaction_id' AS transaction_id, body ->> 'user_id' AS user_id,
       body ->> 'username' AS username, body ->> 'country' AS country,
       CASE WHEN body IS NOT NULL THEN parsed_amount END AS amount,
       body ->> 'currency' AS currency,
       CASE WHEN NOT json_exists(body, 'category') THEN 'unknown' ELSE body ->> 'category' END
           AS category,
       body ->> 'merchant' AS merchant, body ->> 'status' AS status,
       CASE WHEN body IS NOT NULL THEN coalesce(json_extract(body, 'is_fraud')::TEXT = 'true', false)
       END AS is_fraud,
       CASE WHEN regexp_full_match(
                body ->> 'created_at', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?')
            THEN try_cast(body ->> 'created_at' AS TIMESTAMP)
       END AS created_at
FROM judged
