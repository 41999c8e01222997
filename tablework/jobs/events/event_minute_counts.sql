SELECT event_type, window_end, strftime(window_end, '%b-%d %H:%M') AS window_label, count(*) AS n_events
FROM (SELECT event_type, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
