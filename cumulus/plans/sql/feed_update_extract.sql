-- Accepted updates of valid polls.
SELECT poll_id, polled_at, pos, update_id, chat_id FROM updates WHERE chat_id IS NOT NULL
