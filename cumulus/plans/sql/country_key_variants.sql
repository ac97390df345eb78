-- Raw country keys that share their trimmed, lower-cased form with another key.
SELECT * FROM (
  SELECT lower(trim(country)) AS normalised, country, count(*) AS rows, count(DISTINCT snapshot_date) AS dates
  FROM typed WHERE country IS NOT NULL GROUP BY country
) QUALIFY count(*) OVER (PARTITION BY normalised) > 1
