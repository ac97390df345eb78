-- Countries on only one of 2031-03-19 and 2031-03-18.
SELECT coalesce(c.country, p.country) AS country,
       CASE WHEN p.country IS NULL THEN 'current' ELSE 'previous' END AS side,
       coalesce(c.confirmed, p.confirmed) AS confirmed
FROM (SELECT * FROM rollup WHERE snapshot_date = DATE '2031-03-19') c
FULL JOIN (SELECT * FROM rollup WHERE snapshot_date = DATE '2031-03-18') p ON c.country = p.country
WHERE c.country IS NULL OR p.country IS NULL
