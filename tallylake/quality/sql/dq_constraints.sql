WITH rules(table_name, column_name, rule, width) AS (
    SELECT table_name, column_name, 'not_null', NULL FROM {{source_columns}}
    UNION ALL
    VALUES ('raw_users', 'username', 'max_length', 50),
           ('raw_users', 'email', 'max_length', 100),
           ('raw_users', 'country', 'max_length', 50),
           ('raw_transactions', 'currency', 'max_length', 3),
           ('raw_transactions', 'category', 'max_length', 50),
           ('raw_transactions', 'merchant', 'max_length', 100),
           ('raw_transactions', 'status', 'max_length', 20),
           ('raw_transactions', 'transaction_id', 'unique', NULL),
           ('raw_users', 'user_id', 'unique', NULL),
           ('raw_users', 'username', 'unique', NULL),
           ('raw_users', 'email', 'unique', NULL),
           ('raw_users', 'age', 'range', NULL),
           ('raw_transactions', 'user_id', 'foreign_key', NULL)
)
SELECT table_name, column_name, rule,
       CASE rule
           WHEN 'not_null' THEN count(is_cell) - count(value)
           WHEN 'max_length' THEN count(*) FILTER (length(value) > width)
           WHEN 'unique' THEN count(value) - count(DISTINCT value)
           WHEN 'range' THEN count(*) FILTER (try_cast(value AS INT) NOT BETWEEN 18 AND 90)
           ELSE count(value) FILTER (value NOT IN (SELECT user_id FROM raw_users))
       END AS violations
FROM rules
LEFT JOIN {{source_cells}} USING (table_name, column_name)
GROUP BY table_name, column_name, rule
