-- Per-word counts in each 3 s window of arrival time.
-- Capital I with dot lower-cases to 'i' plus a combining dot (Unicode full case mapping).
WITH t AS (
  SELECT line_id, received_at, list_filter(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines
), words AS (
  SELECT line_id, received_at, generate_subscripts(ws, 1)::INTEGER AS pos, unnest(ws) AS word FROM t
), t3 AS (SELECT floor(epoch_us(received_at) / 3000000)::BIGINT * 3000000 AS ws, word FROM words)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end, word, count(*) AS frequency FROM t3 GROUP BY ws, word
