-- Distinct feed chat ids in first-seen order.
SELECT chat_id, seq, first_poll_id, first_pos FROM seen
