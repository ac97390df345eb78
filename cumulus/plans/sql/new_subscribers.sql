-- Feed chat ids that the registry does not hold.
SELECT chat_id, seq FROM fresh
