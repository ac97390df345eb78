-- Request strings delivering the latest report to every recipient.
SELECT r.report_date, t.chat_id,
       'chat_id=' || replace(url_encode(CAST(t.chat_id AS VARCHAR)), '%20', '+') || '&text=' ||
       replace(url_encode(r.text), '%20', '+') AS query_string
FROM (SELECT CAST(chat_id AS BIGINT) AS chat_id FROM subscribers UNION ALL SELECT chat_id FROM fresh) t
CROSS JOIN (SELECT report_date, text FROM report_messages WHERE report_date = (SELECT d FROM report_day)) r
