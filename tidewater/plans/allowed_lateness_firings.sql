-- Firings with 4 s allowed lateness: one per window for its on-time rows,
-- one more for every late row with the window's rows so far.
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
         max(value * 1000000) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 0 AS wm
  FROM parsed
), classified AS (
  SELECT *, CASE WHEN wm IS NULL OR wm < ws + 3000000 - 1000 THEN 'on_time'
                 WHEN wm < ws + 3000000 - 1000 + 4000000 THEN 'late'
                 ELSE 'dropped' END AS status
  FROM marked
), kept AS (
  SELECT * FROM classified WHERE status <> 'dropped'
), ontime AS (
  SELECT key, ws, 'on_time' AS kind, max(seq) AS fired_by, count(*) AS n,
         string_agg('(' || key || ',' || value || ')', '' ORDER BY seq) AS records
  FROM kept WHERE status = 'on_time' GROUP BY key, ws
), late AS (
  SELECT l.key, l.ws, 'late' AS kind, l.seq AS fired_by,
         (SELECT count(*) FROM kept k WHERE k.key = l.key AND k.ws = l.ws AND k.seq <= l.seq) AS n,
         (SELECT string_agg('(' || k.key || ',' || k.value || ')', '' ORDER BY k.seq)
            FROM kept k WHERE k.key = l.key AND k.ws = l.ws AND k.seq <= l.seq) AS records
  FROM kept l WHERE l.status = 'late'
)
SELECT key, make_timestamp(ws) AS window_start, make_timestamp(ws + 3000000) AS window_end,
       kind, fired_by, n, records
FROM (SELECT * FROM ontime UNION ALL SELECT * FROM late)
