-- Silences of more than 60 s between consecutive distinct update times, and the open silence at the end.
WITH split AS (
  SELECT line_id, received_at, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS parts
  FROM activity_lines
), rows AS (
  SELECT line_id, received_at, parts[1] AS org_id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS updated_at,
         parts[3] AS data, len(parts) AS nf
  FROM split
), activity AS (
  SELECT line_id, received_at, org_id, updated_at, data FROM rows
  WHERE nf BETWEEN 2 AND 3 AND org_id <> '' AND updated_at IS NOT NULL
), s AS (
  SELECT DISTINCT org_id, updated_at FROM activity
), p AS (
  SELECT org_id, updated_at, lag(updated_at) OVER (PARTITION BY org_id ORDER BY updated_at) AS prev FROM s
)
SELECT org_id, prev AS silent_from, updated_at AS silent_until, updated_at - prev AS silent_seconds
FROM p WHERE prev IS NOT NULL AND updated_at - prev > 60
UNION ALL
SELECT org_id, max(updated_at), NULL, 1710115200 - max(updated_at)
FROM activity GROUP BY org_id HAVING 1710115200 - max(updated_at) > 60
