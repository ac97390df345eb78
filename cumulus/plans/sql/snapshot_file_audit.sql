-- Status of every landing.
SELECT file_id, file_name, snapshot_date, missing,
       list_filter(cols, lambda x: NOT list_contains(required, x)) AS extra,
       list_filter(cols, lambda x: list_contains(required, x)) <> list_filter(required, lambda x: list_contains(cols, x)) AS reordered,
       CASE WHEN snapshot_date IS NULL THEN 'bad_name'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, file_id DESC) > 1 THEN 'superseded'
            ELSE 'current' END AS status
FROM checked
