-- Per report date of the delivery history: deliveries, distinct chats and extra copies.
SELECT d.report_date,
       s.n + (SELECT count(*) FROM seen f
              WHERE f.chat_id NOT IN (SELECT chat_id FROM subscribers WHERE chat_id IS NOT NULL)
                AND f.first_at < CAST(d.report_date + 1 AS TIMESTAMP) + INTERVAL '5 hours 55 minutes') AS deliveries,
       s.d + (SELECT count(*) FROM seen f
              WHERE f.chat_id NOT IN (SELECT chat_id FROM subscribers WHERE chat_id IS NOT NULL)
                AND f.first_at < CAST(d.report_date + 1 AS TIMESTAMP) + INTERVAL '5 hours 55 minutes') AS distinct_chats,
       s.n - s.d AS extra_copies
FROM (SELECT c.snapshot_date AS report_date FROM current_landing c JOIN current_landing p
        ON p.snapshot_date = c.snapshot_date - 1 WHERE len(c.missing) = 0 AND len(p.missing) = 0) d,
     (SELECT count(chat_id) AS n, count(DISTINCT chat_id) AS d FROM subscribers) s
