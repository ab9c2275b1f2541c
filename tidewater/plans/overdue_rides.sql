-- Rides without an end record by the line at which the clock passes their start by two hours.
WITH rs AS (
  SELECT line_id, file_name, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM ride_lines
), rx AS (
  SELECT line_id, file_name, p, CASE WHEN regexp_full_match(p[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN substr(p[3], 1, 10) || ' ' || substr(p[3], 12, 8) ELSE p[3] END AS end_text, CASE WHEN regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z') THEN substr(p[4], 1, 10) || ' ' || substr(p[4], 12, 8) ELSE p[4] END AS start_text FROM rs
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
), told AS (
  SELECT *, CASE is_start WHEN 'START' THEN start_time ELSE end_time END AS tm
  FROM rides WHERE ride_id IS NOT NULL AND is_start IN ('START', 'END')
), clock AS (
  SELECT line_id, max(tm) OVER (ORDER BY line_id) AS now FROM told
), first_start AS (
  SELECT * FROM told WHERE is_start = 'START' QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY line_id) = 1
), due AS (
  SELECT s.ride_id, s.driver_id, s.taxi_id, s.start_time, min(c.line_id) AS reported_at
  FROM first_start s JOIN clock c ON c.line_id >= s.line_id AND c.now > s.start_time + INTERVAL 2 HOUR
  GROUP BY ALL
)
SELECT * FROM due
WHERE NOT EXISTS (SELECT 1 FROM told e WHERE e.is_start = 'END' AND e.ride_id = due.ride_id AND e.line_id <= reported_at)
