-- Mean value of each key in each hour, weighted by how long its readings hold.
WITH split AS (
  SELECT seq, received_at,
         string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM reading_lines
), typed AS (
  SELECT seq, received_at, len(parts) = 2 AS two, parts[1] AS f1,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS v
  FROM split
), lines AS (
SELECT seq, received_at,
       CASE WHEN two THEN f1 ELSE 'default' END AS key,
       CASE WHEN two THEN v ELSE 0 END AS value,
       NOT two AS malformed
FROM typed
WHERE NOT two OR v IS NOT NULL
), held AS (
  SELECT key, value, epoch_us(received_at) AS a, lead(epoch_us(received_at)) OVER (PARTITION BY key ORDER BY received_at, seq) AS b
  FROM lines WHERE NOT malformed
), hours AS (
  SELECT key, value, a, b, unnest(range(a // 3600000000, (b - 1) // 3600000000 + 1)) * 3600000000 AS h FROM held WHERE b > a
), parts AS (
  SELECT key, h, value, least(b, h + 3600000000) - greatest(a, h) AS us FROM hours
)
SELECT key, make_timestamp(h) AS hour, sum(value::DOUBLE * us) / sum(us) AS level, sum(us) / 1000000 AS covered_seconds
FROM parts GROUP BY key, h
