SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))::DATE
           AS day
FROM raw_transactions
WHERE amount > 0
