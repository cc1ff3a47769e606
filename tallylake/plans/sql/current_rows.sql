SELECT *, NULL::DATE AS run_date
FROM raw_transactions
WHERE transaction_id NOT IN (SELECT transaction_id FROM transaction_deltas)
UNION ALL
SELECT *
FROM transaction_deltas
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY run_date DESC) = 1
