-- One buffer for all keys of readings above 80; every third raises an alert.
WITH split AS (
  SELECT seq, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM reading_lines
), typed AS (
  SELECT seq, len(parts) = 2 AS two, parts[1] AS f1,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS v
  FROM split
), readings AS (
  SELECT seq, CASE WHEN two THEN f1 ELSE 'default' END AS key, CASE WHEN two THEN v ELSE 0 END AS value
  FROM typed WHERE NOT two OR v IS NOT NULL
), b AS (
  SELECT *, value <> 0 AND value > 80 AS breach FROM readings
), c AS (
  SELECT *, sum(CASE WHEN breach THEN 1 ELSE 0 END) OVER (ORDER BY seq) AS c FROM b
), g AS (
  SELECT *, CASE WHEN breach THEN (c - 1) // 3 END AS grp FROM c
), trip AS (
  SELECT grp, max(seq) AS last_seq, list(value ORDER BY seq) AS vals
  FROM g WHERE breach GROUP BY grp HAVING count(*) = 3
), alerts AS (
  SELECT g.seq, g.key, g.value,
         CASE WHEN g.value = 0 THEN 'zero' WHEN t.last_seq IS NOT NULL THEN 'alert' ELSE 'pass' END AS kind,
         t.vals AS "values"
  FROM g LEFT JOIN trip t ON t.grp = g.grp AND t.last_seq = g.seq
)
SELECT * FROM alerts
