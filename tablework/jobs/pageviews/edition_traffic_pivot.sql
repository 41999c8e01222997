SELECT project, sum(requests)::BIGINT AS total_requests, sum(bytes_served)::DECIMAL(38, 0) AS total_bytes_served,
    (sum(requests) FILTER (site = 'desktop'))::BIGINT AS desktop_requests,
    (sum(requests) FILTER (site = 'mobile'))::BIGINT AS mobile_requests,
    avg(requests) FILTER (site = 'desktop') AS desktop_avg_requests,
    avg(requests) FILTER (site = 'mobile') AS mobile_avg_requests,
    coalesce(desktop_requests, 0) - coalesce(mobile_requests, 0) AS desktop_lead
FROM pagecounts
GROUP BY project
