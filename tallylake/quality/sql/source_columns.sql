SELECT 'raw_transactions' AS table_name, column_name, column_type = 'VARCHAR' AS is_text
FROM (DESCRIBE raw_transactions)
UNION ALL
SELECT 'raw_users', column_name, column_type = 'VARCHAR'
FROM (DESCRIBE raw_users)
