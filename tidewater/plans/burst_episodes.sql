-- Burst alerts merged into runs whose consecutive alert seconds are at most 60 s apart.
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
), sec AS (
  SELECT org_id, updated_at AS second, count(*) AS n FROM activity GROUP BY 1, 2
), scored AS (
  SELECT org_id, second,
         sum(CASE WHEN n > 50 THEN 1 ELSE 0 END) OVER (PARTITION BY org_id ORDER BY second
             RANGE BETWEEN 60 PRECEDING AND CURRENT ROW) AS risks
  FROM sec
), alerts AS (
  SELECT org_id, second, risks::BIGINT AS risks FROM scored WHERE risks > 40
), marked AS (
  SELECT *, CASE WHEN lag(second) OVER (PARTITION BY org_id ORDER BY second) IS NULL
                   OR second - lag(second) OVER (PARTITION BY org_id ORDER BY second) > 60 THEN 1 ELSE 0 END AS s
  FROM alerts
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY org_id ORDER BY second) AS ep FROM marked
)
SELECT org_id, min(second) AS first_alert, max(second) AS last_alert, count(*) AS alert_seconds,
       max(risks) AS peak_risks
FROM numbered GROUP BY org_id, ep
