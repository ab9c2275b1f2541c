-- Every word of each file, weighted by how few other files contain it.
-- Capital I with dot lower-cases to 'i' plus a combining dot (Unicode full case mapping).
WITH t AS (
  SELECT line_id, file_name, line_no, list_filter(regexp_split_to_array(lower(replace(line, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda x: x <> '') AS ws
  FROM text_lines
), words AS (
  SELECT line_id, file_name, line_no, unnest(ws) AS word FROM t
), entries AS (
  SELECT word, file_name, count(*) AS occurrences, count(DISTINCT line_id) AS lines, min(line_no) AS first_line_no
  FROM words GROUP BY 1, 2
)
SELECT *, occurrences * ln((SELECT count(DISTINCT file_name) FROM text_lines) / count(*) OVER (PARTITION BY word)) AS weight
FROM entries
