-- Each key's records per 2 s window of arrival time.
WITH split AS (
  SELECT seq, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM event_lines
), typed AS (
  SELECT seq, received_at, len(parts) = 2 AS two, parts[1] AS f1,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS v
  FROM split
), parsed AS (
  SELECT seq, received_at, CASE WHEN two THEN f1 ELSE 'default' END AS key,
         CASE WHEN two THEN v ELSE 0 END AS value, NOT two AS malformed
  FROM typed WHERE NOT two OR v IS NOT NULL
), w AS (
  SELECT *, floor(epoch_us(received_at) / 2000000)::BIGINT * 2000000 AS ws FROM parsed
)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 2000000) AS window_end,
       count(*) AS n, string_agg('(' || key || ',' || value || ')', '' ORDER BY seq) AS records
FROM w GROUP BY key, ws
