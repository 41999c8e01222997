SELECT gt, hour(arrived)::INTEGER AS hour_of_day, count(*) AS total_events
FROM (
    SELECT gt,
        CASE WHEN arrival_time BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(arrival_time * 1000) END AS arrived
    FROM activity_events
)
GROUP BY ALL
