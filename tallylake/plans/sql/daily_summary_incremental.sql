-- A full rebuild, with the current rows in the place of the source table.
WITH current_rows AS {{current_rows}}
SELECT *
FROM (
    WITH raw_transactions AS (SELECT * EXCLUDE (run_date) FROM current_rows)
    SELECT * FROM {{daily_summary}}
)
