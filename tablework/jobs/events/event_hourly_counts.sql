SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS n_events
FROM events
WHERE ts IS NOT NULL
GROUP BY ALL
