SELECT run_date, row_number() OVER (ORDER BY run_date) AS snapshot_no
FROM (SELECT DISTINCT run_date FROM user_snapshots)
