SELECT 1 AS run_no, count(*) AS input_rows, count(*) AS output_rows FROM activity_events WHERE file_no < 18
UNION ALL
SELECT 2, count(*) FILTER (file_no >= 18), count(*) FROM activity_events
UNION ALL
SELECT 3, 0, count(*) FROM activity_events
