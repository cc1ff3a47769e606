SELECT * FROM user_snapshots WHERE run_date = DATE '2025-02-17'
