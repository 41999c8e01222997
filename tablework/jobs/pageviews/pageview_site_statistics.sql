SELECT site, count(*) AS n_rows, count(requests) AS n_values, sum(requests)::BIGINT AS total_requests,
    avg(requests) AS avg_requests, min(requests) AS min_requests, max(requests) AS max_requests,
    format('{:,}', total_requests) AS total_text, format('{:,.2f}', avg_requests) AS avg_text
FROM pagecounts
GROUP BY site
