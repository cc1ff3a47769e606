SELECT 'raw_transactions' AS table_name, DATE '2025-04-01' AS run_date, count(*) AS row_count,
       count(DISTINCT transaction_id) AS distinct_ids, max(created_at) AS latest_created_at
FROM raw_transactions
UNION ALL
SELECT 'raw_users', DATE '2025-04-01', count(*), count(DISTINCT user_id), max(created_at)
FROM raw_users
