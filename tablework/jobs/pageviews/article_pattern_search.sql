SELECT pattern_no, article, count(*) AS n_rows, coalesce(sum(requests), 0)::BIGINT AS total_requests
FROM pagecounts
JOIN (VALUES (1, '%\_Washington'), (2, 'Martha\_%'), (3, 'Martha_%')) AS patterns(pattern_no, pattern)
    ON article LIKE pattern ESCAPE '\'
WHERE project = 'en'
GROUP BY ALL
