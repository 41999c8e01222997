SELECT row_number() OVER (ORDER BY sum(requests) DESC, article)::INTEGER AS place, article,
    sum(requests)::BIGINT AS total_requests
FROM pagecounts
WHERE project = 'en' AND requests IS NOT NULL
    AND article NOT IN ('Main_Page', '-') AND NOT starts_with(article, 'Special:')
GROUP BY article
QUALIFY place <= 10
