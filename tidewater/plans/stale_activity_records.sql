-- Records received more than 60 s after their update time.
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
), d AS (
  SELECT line_id, org_id, updated_at,
         epoch_us(received_at) - updated_at * 1000000 AS lag_us
  FROM activity WHERE abs(updated_at) < 9000000000000
)
SELECT line_id, org_id, updated_at, (lag_us // 1000000)::BIGINT AS idle_seconds
FROM d WHERE lag_us > 60000000
