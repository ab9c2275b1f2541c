-- Typed rows of the event feed: two fields give (key, value); any other
-- field count gives ('default', 0); bad integer values are left out.
WITH split AS (
  SELECT seq, received_at,
         string_split(regexp_replace(line, ',+$', ''), ',') AS parts
  FROM event_lines
), typed AS (
  SELECT seq, received_at, len(parts) = 2 AS two, parts[1] AS f1,
         CASE WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS v
  FROM split
)
SELECT seq, received_at,
       CASE WHEN two THEN f1 ELSE 'default' END AS key,
       CASE WHEN two THEN v ELSE 0 END AS value,
       NOT two AS malformed
FROM typed
WHERE NOT two OR v IS NOT NULL
