-- Fare lines lacking a driver id or a total (absent or empty field).
WITH f AS (SELECT line_id, string_split(line, ',') AS p FROM fare_lines)
SELECT line_id, coalesce(p[1], '') = '' AS missing_driver, coalesce(p[8], '') = '' AS missing_total
FROM f WHERE coalesce(p[1], '') = '' OR coalesce(p[8], '') = ''
