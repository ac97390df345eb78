-- Line views of the snapshot oracles (DuckDB) over one landing choice: raw lines
-- with their malformed count cells, typed lines, rollups, progress and ranking.
raw_lines AS (
  SELECT c.snapshot_date, r.*,
         list_filter([
           CASE WHEN NOT (r.Confirmed IS NULL OR r.Confirmed = '' OR r.Confirmed IN ({tokens}))
                 AND NOT regexp_full_match(r.Confirmed, '-?[0-9]+(\.0+)?') THEN 'Confirmed' END,
           CASE WHEN NOT (r.Deaths IS NULL OR r.Deaths = '' OR r.Deaths IN ({tokens}))
                 AND NOT regexp_full_match(r.Deaths, '-?[0-9]+(\.0+)?') THEN 'Deaths' END,
           CASE WHEN NOT (r.Recovered IS NULL OR r.Recovered = '' OR r.Recovered IN ({tokens}))
                 AND NOT regexp_full_match(r.Recovered, '-?[0-9]+(\.0+)?') THEN 'Recovered' END,
           CASE WHEN NOT (r.Active IS NULL OR r.Active = '' OR r.Active IN ({tokens}))
                 AND NOT regexp_full_match(r.Active, '-?[0-9]+(\.0+)?') THEN 'Active' END
         ], lambda x: x IS NOT NULL) AS bad_columns
  FROM {landing} c JOIN snapshot_rows r USING (file_id)
  WHERE len(c.missing) = 0
), typed AS (
  SELECT snapshot_date, file_id,
         CASE WHEN Admin2 IS NULL OR Admin2 = '' OR Admin2 IN ({tokens}) THEN NULL ELSE Admin2 END AS admin2,
         CASE WHEN Province_State IS NULL OR Province_State = '' OR Province_State IN ({tokens}) THEN NULL ELSE Province_State END AS province,
         CASE WHEN Country_Region IS NULL OR Country_Region = '' OR Country_Region IN ({tokens}) THEN NULL ELSE Country_Region END AS country,
         CASE WHEN Confirmed IS NULL OR Confirmed = '' OR Confirmed IN ({tokens}) THEN NULL ELSE CAST(regexp_extract(Confirmed, '^(-?[0-9]+)', 1) AS BIGINT) END AS confirmed,
         CASE WHEN Deaths IS NULL OR Deaths = '' OR Deaths IN ({tokens}) THEN NULL ELSE CAST(regexp_extract(Deaths, '^(-?[0-9]+)', 1) AS BIGINT) END AS deaths,
         CASE WHEN Recovered IS NULL OR Recovered = '' OR Recovered IN ({tokens}) THEN NULL ELSE CAST(regexp_extract(Recovered, '^(-?[0-9]+)', 1) AS BIGINT) END AS recovered,
         CASE WHEN Active IS NULL OR Active = '' OR Active IN ({tokens}) THEN NULL ELSE CAST(regexp_extract(Active, '^(-?[0-9]+)', 1) AS BIGINT) END AS active
  FROM raw_lines WHERE len(bad_columns) = 0
), rollup AS (
  SELECT snapshot_date, country,
         CAST(coalesce(sum(confirmed), 0) AS BIGINT) AS confirmed, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
         CAST(coalesce(sum(recovered), 0) AS BIGINT) AS recovered, CAST(coalesce(sum(active), 0) AS BIGINT) AS active
  FROM typed WHERE country IS NOT NULL GROUP BY snapshot_date, country
), rollup_ratio AS (
  SELECT *, deaths / nullif(confirmed, 0) * 100 AS ratio FROM rollup
), progress AS (
  SELECT c.snapshot_date AS report_date, c.country,
         c.confirmed AS confirmed_cur, p.confirmed AS confirmed_prev, c.deaths AS deaths_cur, p.deaths AS deaths_prev,
         c.recovered AS recovered_cur, p.recovered AS recovered_prev, c.active AS active_cur, p.active AS active_prev,
         c.ratio AS ratio_cur, p.ratio AS ratio_prev,
         c.confirmed - p.confirmed AS confirmed_add, c.recovered - p.recovered AS recovered_add,
         c.deaths - p.deaths AS deaths_add, c.active - p.active AS active_add,
         c.ratio - p.ratio AS ratio_change
  FROM rollup_ratio c JOIN rollup_ratio p ON c.country = p.country AND p.snapshot_date = c.snapshot_date - {lag}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY confirmed_add DESC, recovered_add DESC,
                                deaths_add DESC, active_add DESC, country) - 1 AS position
  FROM progress
)
