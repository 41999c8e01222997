SELECT nullif(project, '') AS project, nullif(article, '') AS article, requests, bytes_served,
    nullif(captured_at, '') AS captured_at, nullif(site, '') AS site
FROM pagecounts
