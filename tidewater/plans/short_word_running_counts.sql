-- Running count of each short word, with the arrival time of its first occurrence.
-- Capital I with dot lower-cases to 'i' plus a combining dot (Unicode full case mapping).
WITH t AS (
  SELECT line_id, received_at, list_filter(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines
), words AS (
  SELECT line_id, received_at, generate_subscripts(ws, 1)::INTEGER AS pos, unnest(ws) AS word FROM t
), s AS (SELECT * FROM words WHERE length(word) < 5)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos) AS running_count,
       'out: ' || strftime(first_value(received_at) OVER (PARTITION BY word ORDER BY line_id, pos)::TIMESTAMP, '%Y-%m-%d %H:%M:%S') AS stamp
FROM s
