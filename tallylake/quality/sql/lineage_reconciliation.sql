SELECT created_at::DATE AS created_date, count(*) AS source_rows,
       count(*) FILTER (amount IS NULL OR amount <= 0) AS filtered_rows,
       count(*) FILTER (amount > 0) AS staging_rows,
       count(*) FILTER (amount > 0 AND copy_no > 1) AS repeated_rows,
       count(*) FILTER (amount > 0 AND copy_no = 1) AS silver_rows,
       sum(if(amount > 0, amount, 0))::DECIMAL(22, 2) AS staging_amount,
       sum(if(amount > 0 AND copy_no > 1, amount, 0))::DECIMAL(22, 2) AS repeated_amount,
       sum(if(amount > 0 AND copy_no = 1, amount, 0))::DECIMAL(22, 2) AS silver_amount
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id) AS copy_no FROM raw_transactions)
GROUP BY created_date
