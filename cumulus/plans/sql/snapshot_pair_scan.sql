-- Typed rows of the latest accepted date and the day before.
SELECT snapshot_date, file_id, admin2, province, country, confirmed, deaths, recovered, active
FROM typed WHERE snapshot_date IN ((SELECT d FROM report_day), (SELECT d FROM report_day) - 1)
