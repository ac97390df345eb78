-- Shared views of the feed oracles (DuckDB): parsed polls and their elements.
polls AS (
  SELECT poll_id, polled_at, body,
         CASE WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
              WHEN coalesce(json_type(body, '$.result'), 'NULL') <> 'ARRAY' THEN 'no_result' END AS reason
  FROM feed_polls
), elements AS (
  SELECT poll_id, polled_at, CAST(i AS INTEGER) AS pos, json_extract(body, '$.result[' || i || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.result') AS BIGINT))) AS i FROM polls WHERE reason IS NULL)
), judged AS (
  SELECT poll_id, polled_at, pos, TRY_CAST(json_extract(e, '$.update_id') AS BIGINT) AS update_id,
         json_type(e, '$.message') = 'OBJECT' AS has_message,
         json_type(e, '$.message.chat.id') AS id_type,
         TRY_CAST(json_extract_string(e, '$.message.chat.id') AS DOUBLE) AS id_double,
         TRY_CAST(json_extract_string(e, '$.message.chat.id') AS BIGINT) AS id_bigint,
         TRY_CAST(json_extract_string(e, '$.message.chat.id') AS HUGEINT) AS id_huge
  FROM elements
), updates AS (
  SELECT poll_id, polled_at, pos, update_id,
         CASE WHEN coalesce(has_message, false) AND id_type IN ('BIGINT', 'UBIGINT')
                   AND id_huge BETWEEN -9223372036854775808 AND 9223372036854775807 THEN CAST(id_huge AS BIGINT)
              WHEN coalesce(has_message, false) AND id_type = 'DOUBLE' AND id_double = floor(id_double)
                   AND id_double >= -9223372036854775808 AND id_double < 9223372036854775807 THEN CAST(id_double AS BIGINT)
         END AS chat_id,
         coalesce(has_message, false) AS has_message
  FROM judged
), firsts AS (
  SELECT chat_id, arg_min(poll_id, (polled_at, poll_id, pos)) AS first_poll_id,
         arg_min(pos, (polled_at, poll_id, pos)) AS first_pos, min((polled_at, poll_id, pos)) AS k,
         min(polled_at) AS first_at
  FROM updates WHERE chat_id IS NOT NULL GROUP BY chat_id
), seen AS (
  SELECT chat_id, CAST(row_number() OVER (ORDER BY k) - 1 AS BIGINT) AS seq, first_poll_id, first_pos, k, first_at
  FROM firsts
), fresh AS (
  SELECT chat_id, CAST(row_number() OVER (ORDER BY k) - 1 AS BIGINT) AS seq FROM seen
  WHERE chat_id NOT IN (SELECT chat_id FROM subscribers WHERE chat_id IS NOT NULL)
)
