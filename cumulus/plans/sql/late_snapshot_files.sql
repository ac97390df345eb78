-- Dated landings that arrived after 05:55 on the day after their date.
SELECT file_id, file_name, snapshot_date, landed_at,
       CAST(floor(epoch(landed_at - (CAST(snapshot_date + 1 AS TIMESTAMP) + INTERVAL '5 hours 55 minutes')) / 60) AS BIGINT) AS minutes_late,
       row_number() OVER (PARTITION BY file_name ORDER BY landed_at, file_id) > 1 AS is_correction
FROM checked WHERE snapshot_date IS NOT NULL
QUALIFY landed_at > CAST(snapshot_date + 1 AS TIMESTAMP) + INTERVAL '5 hours 55 minutes'
