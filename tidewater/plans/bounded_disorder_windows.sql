-- On-time records of each key and 3 s window under a 5 s watermark delay.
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
), marked AS (
  SELECT seq, key, value,
         floor(value / 3)::BIGINT * 3000000 AS ws,
         max(value * 1000000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS wm
  FROM parsed
), classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 3000000 - 1000 THEN 'on_time'
                 WHEN wm < ws + 3000000 - 1000 + 0 THEN 'late'
                 ELSE 'dropped' END AS status
  FROM marked
)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       count(*) AS n,
       string_agg('(' || key || ',' || value || ')', '' ORDER BY seq) AS records
FROM classified WHERE status = 'on_time' GROUP BY key, ws
