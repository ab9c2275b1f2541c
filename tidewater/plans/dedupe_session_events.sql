-- The first arrival of each (key, ts_ms, weight), null equal to null.
SELECT min(event_seq) AS event_seq, key, ts_ms, weight
FROM session_events GROUP BY key, ts_ms, weight
