-- Distinct reading values and parsed rows.
WITH split AS (
  SELECT seq, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM reading_lines
), typed AS (
  SELECT seq, len(parts) = 2 AS two, parts[1] AS f1,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS v
  FROM split
), readings AS (
  SELECT seq, CASE WHEN two THEN f1 ELSE 'default' END AS key, CASE WHEN two THEN v ELSE 0 END AS value
  FROM typed WHERE NOT two OR v IS NOT NULL
)
SELECT count(DISTINCT value) AS n_distinct, count(*) AS n_rows FROM readings
