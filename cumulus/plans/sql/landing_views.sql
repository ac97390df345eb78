-- Landing views of the snapshot oracles (DuckDB): every landing with its header
-- checks, the current and the first landing per date, and the latest accepted date.
landings AS (
  SELECT f.*,
         CASE WHEN regexp_full_match(file_name, '[0-9]{2}-[0-9]{2}-[0-9]{4}\.csv')
              THEN CAST(try_strptime(substr(file_name, 1, 10), '%m-%d-%Y') AS DATE) END AS snapshot_date,
         string_split(header, ',') AS cols,
         ['FIPS', 'Admin2', 'Province_State', 'Country_Region', 'Last_Update', 'Lat', 'Long_',
          'Confirmed', 'Deaths', 'Recovered', 'Active', 'Combined_Key', 'Incident_Rate',
          'Case_Fatality_Ratio'] AS required
  FROM snapshot_files f
), checked AS (
  SELECT *, list_filter(required, lambda x: NOT list_contains(cols, x)) AS missing FROM landings
), current_landing AS (
  SELECT * FROM checked WHERE snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY landed_at DESC, file_id DESC) = 1
), first_landing AS (
  SELECT * FROM checked WHERE snapshot_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_date ORDER BY landed_at ASC, file_id ASC) = 1
), report_day AS (
  SELECT max(snapshot_date) AS d FROM current_landing WHERE len(missing) = 0
)
