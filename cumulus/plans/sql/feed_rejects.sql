-- Rejected polls and updates with their reason.
SELECT poll_id, CAST(NULL AS INTEGER) AS pos, reason FROM polls WHERE reason IS NOT NULL
UNION ALL
SELECT poll_id, pos, CASE WHEN NOT has_message THEN 'no_message' ELSE 'bad_chat_id' END AS reason
FROM updates WHERE chat_id IS NULL
