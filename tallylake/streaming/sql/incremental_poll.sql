SELECT (row_number() OVER (ORDER BY created_at, transaction_id))::INT AS row_no, *
FROM (SELECT DISTINCT * FROM {{publishable_payments}})
WHERE (created_at, transaction_id)
    > (TIMESTAMP '2025-02-14 03:00:00', '80000000-0000-0000-0000-000000000000')
QUALIFY row_no <= 500
