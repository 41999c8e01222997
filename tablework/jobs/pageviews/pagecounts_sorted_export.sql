SELECT row_number() OVER (ORDER BY requests DESC NULLS LAST, project NULLS LAST, article NULLS LAST) AS sort_position,
    project, article, requests
FROM pagecounts
