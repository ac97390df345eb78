-- Progress rows of every report date.
SELECT report_date, country, confirmed_cur, confirmed_prev, deaths_cur, deaths_prev, recovered_cur,
       recovered_prev, active_cur, active_prev, ratio_cur, ratio_prev, confirmed_add, recovered_add,
       deaths_add, active_add, ratio_change
FROM progress
