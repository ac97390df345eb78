-- Top ten (country, province) movers of the latest accepted date.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY ca DESC, ra DESC, da DESC, aa DESC, country, province) - 1 AS BIGINT) AS position,
         country, province, CAST(ca AS BIGINT) AS growth
  FROM (
    SELECT c.country, c.province, c.confirmed - p.confirmed AS ca, c.recovered - p.recovered AS ra,
           c.deaths - p.deaths AS da, c.active - p.active AS aa
    FROM (SELECT snapshot_date, country, province,
                 coalesce(sum(confirmed), 0) AS confirmed, coalesce(sum(deaths), 0) AS deaths,
                 coalesce(sum(recovered), 0) AS recovered, coalesce(sum(active), 0) AS active
          FROM typed WHERE country IS NOT NULL AND province IS NOT NULL GROUP BY ALL) c
    JOIN (SELECT snapshot_date, country, province,
                 coalesce(sum(confirmed), 0) AS confirmed, coalesce(sum(deaths), 0) AS deaths,
                 coalesce(sum(recovered), 0) AS recovered, coalesce(sum(active), 0) AS active
          FROM typed WHERE country IS NOT NULL AND province IS NOT NULL GROUP BY ALL) p
      ON c.country = p.country AND c.province = p.province AND p.snapshot_date = c.snapshot_date - 1
    WHERE c.snapshot_date = (SELECT d FROM report_day)
  )
) WHERE position < 10
