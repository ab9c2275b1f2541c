-- Words of every line without case folding.
WITH t AS (
  SELECT line_id,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
              ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS ws
  FROM text_lines
), words AS (
  SELECT line_id, generate_subscripts(ws, 1)::INTEGER AS pos, unnest(ws) AS word FROM t
)
SELECT line_id, pos, word, 1::BIGINT AS frequency FROM words
