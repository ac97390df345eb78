-- Confirmed cases of the seven days after the cutoff, a week before the newest date: per country a line through its
-- last 14 days, whose slope is the median of the slopes between all pairs of days.
SELECT * FROM (
  WITH learned AS (
    SELECT country, snapshot_date - cutoff AS x, confirmed AS y, cutoff
    FROM rollup, (SELECT max(snapshot_date) - 7 AS cutoff FROM current_landing) WHERE snapshot_date BETWEEN cutoff - 13 AND cutoff
  ), slopes AS (
    SELECT a.country, greatest(coalesce(median((b.y - a.y) / (b.x - a.x)), 0), 0) AS slope
    FROM learned a LEFT JOIN learned b ON a.country = b.country AND b.x > a.x GROUP BY a.country
  ), lines AS (
    SELECT country, cutoff, slope, median(y - slope * x) AS height
    FROM learned JOIN slopes USING (country) GROUP BY country, cutoff, slope HAVING max(x) = 0
  )
  SELECT country, CAST(cutoff + CAST(ahead AS INTEGER) AS DATE) AS forecast_date, greatest(height + slope * ahead, 0) AS forecast
  FROM lines, range(1, 8) AS days(ahead)
)
