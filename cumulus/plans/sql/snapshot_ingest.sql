-- Typed rows of every date's current accepted landing.
SELECT snapshot_date, file_id, admin2, province, country, confirmed, deaths, recovered, active FROM typed
