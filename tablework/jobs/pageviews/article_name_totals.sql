SELECT 'suffix' AS name_rule, count(*) AS n_rows, coalesce(sum(requests), 0)::BIGINT AS total_requests
FROM pagecounts
WHERE project = 'en' AND ends_with(article, '_Washington')
UNION ALL
SELECT 'prefix', count(*), coalesce(sum(requests), 0)::BIGINT
FROM pagecounts
WHERE project = 'en' AND starts_with(article, 'Martha_')
