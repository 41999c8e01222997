WITH readings AS (
    SELECT feed, gt, alpha3_code AS country_code3,
        CASE WHEN arrival_time BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamp(arrival_time * 1000) END AS arrived
    FROM activity_events LEFT JOIN country_codes ON english_short_name = geolocation.country
)
SELECT date_trunc('hour', arrived) AS window_start, gt, country_code3,
    count(*) FILTER (feed = 'stream') AS count_before, count(*) AS count_after
FROM readings
WHERE arrived IS NOT NULL
GROUP BY ALL
