-- Per driver and day: completed rides (one per ride id), minutes, and the fares and income of those rides.
WITH rs AS (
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
), fs AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM fare_lines
), fares AS (
  SELECT line_id, p[1] AS driver_id,
         CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ride_id,
         CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS taxi_id,
         p[5] AS payment_type, p[8] AS total_fare,
         CASE WHEN regexp_full_match(p[8], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(p[8] AS DECIMAL(18,2)) END AS total_amount
  FROM fs WHERE len(p) >= 8
), r1 AS (
  SELECT ride_id, driver_id, start_time, minutes FROM rides WHERE is_start = 'END' AND ride_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY line_id DESC) = 1
), f1 AS (
  SELECT ride_id, total_amount FROM fares WHERE ride_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY line_id DESC) = 1
)
SELECT r1.driver_id, CAST(r1.start_time AS DATE) AS day, count(*) AS rides, sum(r1.minutes)::BIGINT AS minutes,
       count(f1.ride_id) AS fares, sum(f1.total_amount)::DECIMAL(18,2) AS income
FROM r1 LEFT JOIN f1 USING (ride_id) GROUP BY 1, 2
