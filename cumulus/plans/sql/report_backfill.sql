-- Report message of every report date.
SELECT report_date, text FROM report_messages
