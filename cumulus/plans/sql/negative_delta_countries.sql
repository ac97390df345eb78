-- Country days whose cumulative counts fell.
SELECT report_date, country, confirmed_add, deaths_add, recovered_add, active_add,
       list_filter([CASE WHEN confirmed_add < 0 THEN 'confirmed' END, CASE WHEN deaths_add < 0 THEN 'deaths' END,
                    CASE WHEN recovered_add < 0 THEN 'recovered' END, CASE WHEN active_add < 0 THEN 'active' END],
                   lambda x: x IS NOT NULL) AS falling
FROM progress
WHERE confirmed_add < 0 OR deaths_add < 0 OR recovered_add < 0 OR active_add < 0
