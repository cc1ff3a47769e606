WITH dates AS {{snapshot_dates}},
copies AS (SELECT DISTINCT * FROM user_snapshots JOIN dates USING (run_date)),
pairs AS (
    SELECT coalesce(b.snapshot_no, a.snapshot_no + 1) AS snapshot_no,
           coalesce(a.user_id, b.user_id) AS user_id,
           CASE WHEN a.user_id IS NULL THEN 'added'
                WHEN b.user_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           concat_ws(',',
               CASE WHEN a.age IS DISTINCT FROM b.age THEN 'age' END,
               CASE WHEN a.country IS DISTINCT FROM b.country THEN 'country' END,
               CASE WHEN a.created_at IS DISTINCT FROM b.created_at THEN 'created_at' END,
               CASE WHEN a.email IS DISTINCT FROM b.email THEN 'email' END,
               CASE WHEN a.username IS DISTINCT FROM b.username THEN 'username' END
           ) AS differences
    FROM copies a
    FULL JOIN copies b ON a.user_id = b.user_id AND b.snapshot_no = a.snapshot_no + 1
)
SELECT run_date, user_id, change_type,
       CASE WHEN change_type = 'changed' THEN differences END AS changed_columns
FROM pairs
JOIN dates USING (snapshot_no)
WHERE snapshot_no > 1 AND differences <> ''
