-- Organisations whose latest update is more than 60 s before 2024-03-11 00:00:00 UTC.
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
)
SELECT org_id, max(updated_at) AS last_updated_at, 1710115200 - max(updated_at) AS idle_seconds
FROM activity GROUP BY org_id HAVING 1710115200 - max(updated_at) > 60
