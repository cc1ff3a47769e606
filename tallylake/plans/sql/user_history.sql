WITH dates AS {{snapshot_dates}},
copies AS (
    SELECT DISTINCT user_id, username, email, country, age, run_date, snapshot_no
    FROM user_snapshots JOIN dates USING (run_date)
),
islands AS (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY user_id, username, email, country, age ORDER BY snapshot_no
    ) AS island
    FROM copies
),
runs AS (
    SELECT user_id, username, email, country, age, island,
           min(run_date) AS valid_from, max(snapshot_no) + 1 AS snapshot_no
    FROM islands
    GROUP BY ALL
)
SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY valid_from))::INT AS version_no,
       username, email, country, age, valid_from, run_date AS valid_to,
       run_date IS NULL AS is_current
FROM runs
LEFT JOIN dates USING (snapshot_no)
