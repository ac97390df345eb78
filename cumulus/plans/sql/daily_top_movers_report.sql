-- Report message of the latest accepted date.
SELECT report_date, text FROM report_messages WHERE report_date = (SELECT d FROM report_day)
