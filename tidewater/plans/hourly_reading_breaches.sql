-- Per key and hour of arrival: readings, zeros, readings above 90 and the largest reading.
WITH split AS (
  SELECT seq, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM reading_lines
), typed AS (
  SELECT seq, received_at, len(parts) = 2 AS two, parts[1] AS f1,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS v
  FROM split
), readings AS (
  SELECT seq, received_at, CASE WHEN two THEN f1 ELSE 'default' END AS key, CASE WHEN two THEN v ELSE 0 END AS value
  FROM typed WHERE NOT two OR v IS NOT NULL
)
SELECT key, make_timestamp(floor(epoch_us(received_at) / 3600000000)::BIGINT * 3600000000) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE value = 0) AS zeros, count(*) FILTER (WHERE value > 90) AS breaches, max(value) AS max_value
FROM readings GROUP BY 1, 2
