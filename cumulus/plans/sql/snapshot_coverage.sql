-- Every calendar date of the history with its landings, status and whether its report can run.
SELECT d.snapshot_date, coalesce(n.landings, 0) AS landings, c.file_id,
       CASE WHEN c.file_id IS NULL THEN 'missing' WHEN len(c.missing) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
       coalesce(len(c.missing) = 0 AND len(p.missing) = 0, false) AS reportable
FROM (SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
      FROM checked WHERE snapshot_date IS NOT NULL) d
LEFT JOIN (SELECT snapshot_date, count(*) AS landings FROM checked WHERE snapshot_date IS NOT NULL GROUP BY 1) n USING (snapshot_date)
LEFT JOIN current_landing c ON c.snapshot_date = d.snapshot_date
LEFT JOIN current_landing p ON p.snapshot_date = d.snapshot_date - 1
