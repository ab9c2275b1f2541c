-- Hourly accepted, defaulted and set-aside counts per line feed.
WITH kv AS (
  SELECT 'event_lines' AS source, received_at, string_split(regexp_replace(line, ',+$', ''), ',') AS parts FROM event_lines
  UNION ALL
  SELECT 'reading_lines', received_at, string_split(regexp_replace(line, ',+$', ''), ',') FROM reading_lines
), kvs AS (
  SELECT source, received_at,
         CASE WHEN len(parts) <> 2 THEN 'defaulted'
              WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL THEN 'accepted'
              ELSE 'set_aside' END AS status
  FROM kv
), nums AS (
  SELECT 'number_lines' AS source, received_at,
         CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL
              THEN 'accepted' ELSE 'set_aside' END AS status
  FROM number_lines
), allrows AS (SELECT * FROM kvs UNION ALL SELECT * FROM nums)
SELECT source, make_timestamp(floor(epoch_us(received_at) / 3600000000)::BIGINT * 3600000000) AS hour,
       count(*) AS lines,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'defaulted') AS defaulted,
       count(*) FILTER (WHERE status = 'set_aside') AS set_aside
FROM allrows GROUP BY 1, 2
