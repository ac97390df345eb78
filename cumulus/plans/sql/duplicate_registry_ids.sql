-- Chat ids stored more than once.
SELECT chat_id, count(*) AS copies FROM subscribers WHERE chat_id IS NOT NULL GROUP BY chat_id HAVING count(*) > 1
