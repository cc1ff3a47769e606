SELECT * REPLACE (
    upper(trim(currency, ' ')) AS currency,
    nullif(lower(trim(category, ' ')), '') AS category,
    lower(trim(status, ' ')) AS status
)
FROM (SELECT DISTINCT * FROM raw_transactions WHERE amount > 0)
