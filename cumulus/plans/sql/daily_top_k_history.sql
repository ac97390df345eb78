-- Top ten movers of every report date.
SELECT report_date, CAST(position AS BIGINT) AS position, country, confirmed_add AS growth
FROM ranked WHERE position < 10
