-- Top-ten rankings that differ between first and current landings.
SELECT coalesce(f.report_date, c.report_date) AS report_date, coalesce(f.position, c.position) AS position,
       f.country AS country_first, f.growth AS growth_first, c.country AS country_current, c.growth AS growth_current
FROM first_top f FULL JOIN current_top c ON f.report_date = c.report_date AND f.position = c.position
WHERE f.country IS DISTINCT FROM c.country OR f.growth IS DISTINCT FROM c.growth
