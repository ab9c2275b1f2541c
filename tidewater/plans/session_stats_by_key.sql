-- Per-user session summary.
WITH e AS (
  SELECT * FROM session_events WHERE ts_ms IS NOT NULL
), p AS (
  SELECT *, lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms, event_seq) AS prev FROM e
), s AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 3 THEN 1 ELSE 0 END)
              OVER (PARTITION BY key ORDER BY ts_ms, event_seq) AS sid FROM p
), sessions AS (
  SELECT key, min(ts_ms) AS session_start, max(ts_ms) + 3 AS session_end,
         arg_max(ts_ms, event_seq) AS last_ts, count(*) AS n, sum(weight)::BIGINT AS total_weight
  FROM s GROUP BY key, sid
)
SELECT key, count(*) AS sessions, sum(n)::BIGINT AS events, max(n) AS max_events,
       avg(session_end - 3 - session_start) AS mean_duration_ms, min(session_start) AS first_start, max(session_end) AS last_end
FROM sessions GROUP BY key
