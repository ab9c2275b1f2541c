-- Every line that the load of its table sets aside, with the reason.
WITH pairs AS (
  SELECT 'event_lines' AS source, seq AS line_id, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM event_lines
  UNION ALL SELECT 'reading_lines', seq, line, string_split(regexp_replace(line, ',+$', ''), ',') FROM reading_lines
), split AS (
  SELECT line_id, received_at, line, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS parts
  FROM activity_lines
), rows AS (
  SELECT line_id, received_at, line, parts[1] AS org_id,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS updated_at,
         parts[3] AS data, len(parts) AS nf
  FROM split
), rs AS (
  SELECT line_id, file_name, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM ride_lines
), rx AS (
  SELECT line_id, file_name, p, p[3] AS end_text, p[4] AS start_text FROM rs
), rt AS (
  SELECT line_id, file_name, len(p) AS nf, p[1] AS driver_id, p[2] AS is_start,
         CASE WHEN regexp_full_match(end_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(end_text, '%Y-%m-%d %H:%M:%S') END AS end_time,
         CASE WHEN regexp_full_match(start_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(start_text, '%Y-%m-%d %H:%M:%S') END AS start_time,
         CASE WHEN regexp_full_match(p[10], '[0-9]+') THEN TRY_CAST(p[10] AS BIGINT) END AS ride_id,
         CASE WHEN regexp_full_match(p[11], '[0-9]+') THEN TRY_CAST(p[11] AS BIGINT) END AS taxi_id,
         p[3] <> end_text OR p[4] <> start_text AS normalized
  FROM rx
), checked AS (
  SELECT *, CASE WHEN nf < 4 THEN 'short_row' WHEN end_time IS NULL THEN 'bad_end_time'
                 WHEN start_time IS NULL THEN 'bad_start_time' END AS reason
  FROM rt
), rides AS (
  SELECT line_id, driver_id, is_start, end_time, start_time,
         trunc((epoch_us(end_time) - epoch_us(start_time)) / 60000000.0)::BIGINT AS minutes,
         ride_id, taxi_id, file_name, coalesce(normalized, false) AS normalized
  FROM checked WHERE reason IS NULL
)
SELECT source, line_id, line, 'bad_value' AS reason FROM pairs
WHERE len(f) = 2 AND (NOT regexp_full_match(f[2], '[+-]?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL)
UNION ALL
SELECT 'number_lines', seq, line, 'bad_value' FROM number_lines
WHERE NOT regexp_full_match(line, '[+-]?[0-9]+') OR TRY_CAST(line AS BIGINT) IS NULL
UNION ALL
SELECT 'activity_lines', line_id, line,
       CASE WHEN nf NOT BETWEEN 2 AND 3 THEN 'field_count' WHEN org_id = '' THEN 'empty_org' ELSE 'bad_time' END
FROM rows WHERE nf NOT BETWEEN 2 AND 3 OR org_id = '' OR updated_at IS NULL
UNION ALL
SELECT 'ride_lines', line_id, l.line, reason FROM checked JOIN ride_lines l USING (line_id) WHERE reason IS NOT NULL
UNION ALL
SELECT 'fare_lines', line_id, line, 'short_row' FROM fare_lines
WHERE len(string_split(regexp_replace(line, ',+$', ''), ',')) < 8
