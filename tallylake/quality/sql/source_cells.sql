SELECT 'raw_transactions' AS table_name, *, true AS is_cell
FROM (SELECT COLUMNS(*)::TEXT FROM raw_transactions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_users', *, true
FROM (SELECT COLUMNS(*)::TEXT FROM raw_users)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
