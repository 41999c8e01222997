SELECT feed, file_no, count(*) FILTER (file_no < 18) AS rows_before, count(*) AS rows_after,
    count(DISTINCT geolocation.country) AS n_countries, max(arrival_time) AS last_arrival
FROM activity_events
GROUP BY feed, file_no
