-- Of the users first seen on a day, how many are active so many days later.
WITH active AS (
  SELECT DISTINCT key, epoch_ms(ts_ms)::DATE AS day FROM session_events WHERE ts_ms IS NOT NULL
), firsts AS (
  SELECT key, day, min(day) OVER (PARTITION BY key) AS first_day FROM active
), sizes AS (
  SELECT first_day, count(DISTINCT key) AS new_users FROM firsts GROUP BY 1
)
SELECT first_day, (day - first_day)::INTEGER AS days_later, count(*) AS users, new_users
FROM firsts JOIN sizes USING (first_day)
GROUP BY 1, 2, 4
