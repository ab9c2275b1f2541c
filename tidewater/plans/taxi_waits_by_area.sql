-- Median minutes until the taxi's next trip, by the area where the last one ended.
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
), ends AS (
  SELECT * FROM rides WHERE ride_id IS NOT NULL AND is_start = 'END'
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY line_id DESC) = 1
), starts AS (
  SELECT * FROM rides WHERE ride_id IS NOT NULL AND is_start = 'START'
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY line_id DESC) = 1
), trips AS (
  SELECT coalesce(e.ride_id, s.ride_id) AS ride_id,
         CASE WHEN e.ride_id IS NOT NULL THEN e.driver_id ELSE s.driver_id END AS driver_id,
         CASE WHEN e.ride_id IS NOT NULL THEN e.taxi_id ELSE s.taxi_id END AS taxi_id,
         CASE WHEN e.ride_id IS NOT NULL THEN e.start_time ELSE s.start_time END AS start_time,
         e.end_time, e.minutes,
         CASE WHEN e.ride_id IS NULL THEN 'no_end' WHEN s.ride_id IS NULL THEN 'no_start' ELSE 'complete' END AS status
  FROM ends e FULL JOIN starts s ON e.ride_id = s.ride_id
), places AS (
  SELECT ride_id, string_split(line, ',') AS f FROM ride_lines JOIN ends USING (line_id)
), numbers AS (
  SELECT ride_id, CASE WHEN regexp_full_match(f[5], '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[5] AS DECIMAL(38,18)) END AS a,
         CASE WHEN regexp_full_match(f[6], '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[6] AS DECIMAL(38,18)) END AS b,
         CASE WHEN regexp_full_match(f[7], '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[7] AS DECIMAL(38,18)) END AS c,
         CASE WHEN regexp_full_match(f[8], '-?[0-9]+([.][0-9]+)?') THEN TRY_CAST(f[8] AS DECIMAL(38,18)) END AS d
  FROM places
), areas AS (
  SELECT ride_id, floor(a * 100)::INTEGER AS from_x, floor(b * 100)::INTEGER AS from_y,
         floor(c * 100)::INTEGER AS to_x, floor(d * 100)::INTEGER AS to_y,
         abs(a) <= 180 AND abs(b) <= 90 AS from_valid, abs(c) <= 180 AND abs(d) <= 90 AS to_valid
  FROM numbers
), known AS (
  SELECT * FROM trips WHERE taxi_id IS NOT NULL
), waits AS (
  SELECT a.ride_id, (epoch(min(b.start_time)) - epoch(a.end_time)) / 60 AS minutes
  FROM known a LEFT JOIN known b ON a.taxi_id = b.taxi_id AND b.start_time >= a.end_time
  WHERE a.end_time > a.start_time GROUP BY a.ride_id, a.end_time
)
SELECT to_x AS x, to_y AS y, count(*) AS trips, count(*) FILTER (minutes IS NULL) AS last_trips,
       median(minutes) AS median_wait_minutes
FROM waits JOIN areas USING (ride_id) WHERE to_valid GROUP BY 1, 2
