-- Every mover of the latest accepted date.
SELECT CAST(position AS BIGINT) AS position, country, confirmed_add AS growth
FROM ranked WHERE report_date = (SELECT d FROM report_day)
