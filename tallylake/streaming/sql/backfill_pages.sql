SELECT (row_no + 499) // 500 AS page_no, count(*)::INT AS row_count,
       arg_min(created_at, row_no) AS first_created_at,
       arg_max(created_at, row_no) AS last_created_at,
       arg_max(transaction_id, row_no) AS last_transaction_id
FROM (
    SELECT *, row_number() OVER (ORDER BY created_at, transaction_id) AS row_no
    FROM (SELECT DISTINCT * FROM {{publishable_payments}})
)
GROUP BY page_no
