-- A full rebuild, with the current rows in the place of the source table.
WITH current_rows AS {{current_rows}}
SELECT rebuilt.*, versions.run_date
FROM (
    WITH raw_transactions AS (SELECT * EXCLUDE (run_date) FROM current_rows)
    SELECT * FROM {{silver_transactions}}
) rebuilt
JOIN (SELECT DISTINCT transaction_id, run_date FROM current_rows) versions USING (transaction_id)
