SELECT coalesce(max(created_at), TIMESTAMP '0001-01-01 00:00:00') AS last_ts FROM raw_transactions
