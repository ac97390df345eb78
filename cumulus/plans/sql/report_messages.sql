-- Report message of every report date.
SELECT d.report_date,
       ' TOP_10 countries for the incidence of the COVID-19 ' || chr(10) || chr(10) || 'Report for: ' ||
       strftime(d.report_date, '%d-%m-%Y') || chr(10) || chr(10) || 'Country➨Growth' || chr(10) ||
       coalesce(t.body, '') AS text
FROM (SELECT c.snapshot_date AS report_date FROM current_landing c JOIN current_landing p
        ON p.snapshot_date = c.snapshot_date - 1 WHERE len(c.missing) = 0 AND len(p.missing) = 0) d
LEFT JOIN (
  SELECT report_date,
         string_agg(CASE WHEN country LIKE '%➨%' OR country LIKE '%"%' OR country LIKE '%' || chr(13) || '%'
                              OR country LIKE '%' || chr(10) || '%'
                         THEN '"' || replace(country, '"', '""') || '"' ELSE country END
                    || '➨' || CAST(confirmed_add AS VARCHAR) || chr(10), '' ORDER BY position) AS body
  FROM ranked WHERE position < 10 GROUP BY report_date
) t USING (report_date)
