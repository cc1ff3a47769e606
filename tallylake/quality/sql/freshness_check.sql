SELECT TIMESTAMP '2025-04-01 06:00:00' AS as_of, count(*) AS recent_count, count(*) > 0 AS passed
FROM raw_transactions
WHERE created_at >= TIMESTAMP '2025-03-31 05:00:00'
