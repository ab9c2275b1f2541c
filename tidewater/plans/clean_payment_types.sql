-- Presence, length and upper-cased payment type of each fare.
WITH fs AS (
  SELECT line_id, string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM fare_lines
), fares AS (
  SELECT line_id, p[1] AS driver_id,
         CASE WHEN regexp_full_match(p[2], '[0-9]+') THEN TRY_CAST(p[2] AS BIGINT) END AS ride_id,
         CASE WHEN regexp_full_match(p[3], '[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS taxi_id,
         p[5] AS payment_type, p[8] AS total_fare,
         CASE WHEN regexp_full_match(p[8], '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(p[8] AS DECIMAL(18,2)) END AS total_amount
  FROM fs WHERE len(p) >= 8
)
SELECT line_id, payment_type, coalesce(payment_type, '') <> '' AS present, coalesce(length(payment_type), 0)::INTEGER AS length,
       CASE WHEN coalesce(payment_type, '') <> '' THEN upper(payment_type) ELSE 'UNKNOWN' END AS cleaned
FROM fares
