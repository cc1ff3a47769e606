WITH cells AS (
    SELECT 'raw_transactions' AS relation, *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_transactions)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_users', *
    FROM (SELECT COLUMNS(*)::TEXT FROM raw_users)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_transactions', *
    FROM (SELECT COLUMNS(*)::TEXT FROM {{stg_transactions}})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'daily_summary', *
    FROM (SELECT COLUMNS(*)::TEXT FROM {{daily_summary}})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_metrics', *
    FROM (SELECT COLUMNS(*)::TEXT FROM {{user_metrics}})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
frequencies AS (SELECT relation, column_name, value, count(*) AS n FROM cells GROUP BY ALL),
tests AS (
    SELECT relation, column_name, unnest(names) AS test, accepted
    FROM (
        VALUES ('raw_transactions', 'transaction_id', ['unique', 'not_null'], NULL),
               ('raw_transactions', 'amount', ['not_null'], NULL),
               ('raw_transactions', 'status', ['accepted_values'], ['completed', 'failed', 'pending']),
               ('raw_users', 'user_id', ['unique', 'not_null'], NULL),
               ('raw_users', 'email', ['unique', 'not_null'], NULL),
               ('stg_transactions', 'transaction_id', ['unique', 'not_null'], NULL),
               ('stg_transactions', 'amount', ['not_null'], NULL),
               ('stg_transactions', 'amount_bucket', ['not_null', 'accepted_values'],
                ['micro', 'small', 'medium', 'large', 'whale']),
               ('daily_summary', 'transaction_date', ['not_null'], NULL),
               ('daily_summary', 'tx_count', ['not_null'], NULL),
               ('daily_summary', 'fraud_rate_pct', ['not_null'], NULL),
               ('user_metrics', 'user_id', ['unique', 'not_null'], NULL),
               ('user_metrics', 'total_transactions', ['not_null'], NULL),
               ('user_metrics', 'is_high_value_user', ['not_null'], NULL)
    ) AS declared(relation, column_name, names, accepted)
)
SELECT relation, column_name, test,
       coalesce(sum(CASE
           WHEN value IS NULL THEN if(test = 'not_null', n, 0)
           WHEN test = 'unique' AND n > 1 THEN 1
           WHEN test = 'accepted_values' AND NOT list_contains(accepted, value) THEN 1
       END), 0)::BIGINT AS failures,
       failures = 0 AS passed
FROM tests
LEFT JOIN frequencies USING (relation, column_name)
GROUP BY relation, column_name, test
