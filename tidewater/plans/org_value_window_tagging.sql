-- Integer lines under the constant key 'orgId', tagged with their 10 s arrival window.
WITH v AS (
  SELECT seq, received_at,
         CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS value
  FROM number_lines
)
SELECT seq, 'orgId' AS key, value,
       make_timestamp(floor(epoch_us(received_at) / 10000000)::BIGINT * 10000000) AS window_start,
       make_timestamp(floor(epoch_us(received_at) / 10000000)::BIGINT * 10000000 + 10000000) AS window_end
FROM v WHERE value IS NOT NULL
