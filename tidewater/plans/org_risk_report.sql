-- Records that arrive when their organisation has over 40 risky seconds, or over 60 s late.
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
), risky AS (
  SELECT org_id, updated_at AS second, line_id AS since FROM activity
  QUALIFY row_number() OVER (PARTITION BY org_id, updated_at ORDER BY line_id) = 51
), judged AS (
  SELECT a.line_id, a.org_id, a.updated_at, count(r.since) AS risks,
         epoch_us(a.received_at)::HUGEINT > (a.updated_at::HUGEINT + 60) * 1000000 AS inactive
  FROM activity a LEFT JOIN risky r
    ON r.org_id = a.org_id AND r.second <= a.updated_at AND r.second::HUGEINT + 60 >= a.updated_at AND r.since <= a.line_id
  GROUP BY a.line_id, a.org_id, a.updated_at, a.received_at
)
SELECT line_id, org_id, updated_at, risks, risks > 40 AS very_active, inactive
FROM judged WHERE risks > 40 OR inactive
