-- Word occurrences routed by length; five-character words are absent.
-- Capital I with dot lower-cases to 'i' plus a combining dot (Unicode full case mapping).
WITH t AS (
  SELECT line_id, received_at, list_filter(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines
), words AS (
  SELECT line_id, received_at, generate_subscripts(ws, 1)::INTEGER AS pos, unnest(ws) AS word FROM t
)
SELECT line_id, pos, word, CASE WHEN length(word) < 5 THEN 'short' ELSE 'long' END AS route FROM words WHERE length(word) <> 5
