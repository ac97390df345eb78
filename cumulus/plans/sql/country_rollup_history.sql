-- Country rollups of every accepted date.
SELECT snapshot_date, country, confirmed, deaths, recovered, active, ratio FROM rollup_ratio
