-- Top ten movers of the latest accepted date against seven days earlier.
SELECT CAST(position AS BIGINT) AS position, country, confirmed_add AS growth
FROM ranked WHERE report_date = (SELECT d FROM report_day) AND position < 10
