-- One summary row for every 3 s window of event time and every session.
WITH split AS (
  SELECT seq, received_at,
         string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM event_lines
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
), timed AS (
  SELECT seq, key, value, TRY_CAST((value::HUGEINT - ((value % 3) + 3) % 3) * 1000 AS BIGINT) AS window_start
  FROM lines WHERE TRY_CAST(value::HUGEINT * 1000 AS BIGINT) IS NOT NULL
), e AS (
  SELECT * FROM session_events WHERE ts_ms IS NOT NULL
), p AS (
  SELECT *, lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms, event_seq) AS prev FROM e
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 3 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY ts_ms, event_seq) AS sid FROM p
)
SELECT 'event_lines' AS source, key, window_start, window_start + 3000 AS window_end, count(*) AS n,
       min(seq) AS first_seq, max(seq) AS last_seq, sum(value)::BIGINT AS value_sum
FROM timed GROUP BY key, window_start
UNION ALL
SELECT 'session_events', key, min(ts_ms), max(ts_ms) + 3, count(*), min(event_seq), max(event_seq), sum(weight)::BIGINT
FROM s GROUP BY key, sid
