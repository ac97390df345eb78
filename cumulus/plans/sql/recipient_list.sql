-- Stored registry rows, then new ids.
SELECT CAST(chat_id AS BIGINT) AS chat_id, false AS is_new FROM subscribers
UNION ALL
SELECT chat_id, true AS is_new FROM fresh
