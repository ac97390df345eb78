-- Countries whose case fatality ratio rose most on the latest accepted date.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ratio_change DESC, country) - 1 AS BIGINT) AS position,
         country, ratio_prev, ratio_cur, ratio_change
  FROM progress WHERE report_date = (SELECT d FROM report_day) AND ratio_change IS NOT NULL
) WHERE position < 10
