SELECT event_type, try((props ->> 'k')::BIGINT) AS k, count(*) AS n_events
FROM events
GROUP BY ALL
