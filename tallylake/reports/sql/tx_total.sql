SELECT count() AS total_transactions FROM raw_transactions
