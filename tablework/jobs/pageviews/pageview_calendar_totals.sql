SELECT year(captured)::INTEGER AS capture_year, month(captured)::INTEGER AS capture_month,
    hour(captured)::INTEGER AS capture_hour, count(*) AS n_rows, sum(requests)::BIGINT AS total_requests
FROM (
    SELECT requests,
        CASE WHEN regexp_full_match(captured_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(captured_at AS TIMESTAMP) END AS captured
    FROM pagecounts
)
GROUP BY ALL
