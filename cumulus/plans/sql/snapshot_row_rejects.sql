-- Lines of current complete-header landings with malformed count cells.
SELECT file_id, snapshot_date, Country_Region AS country, Combined_Key AS combined_key, bad_columns
FROM raw_lines WHERE len(bad_columns) > 0
