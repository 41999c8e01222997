SELECT count(*) AS total_rows,
    count(DISTINCT [article]) AS distinct_articles,
    count(DISTINCT [project]) AS distinct_projects,
    count(DISTINCT (project, article, requests, bytes_served)) AS distinct_records
FROM pagecounts
