WITH cells AS (
    SELECT column_name, text,
        CASE WHEN column_name NOT IN ('unique_carrier', 'tail_num', 'origin', 'dest') THEN text::DOUBLE END AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS n_rows, count(*) - count(text) AS n_nulls,
    count(DISTINCT if(number = 0, '0', text)) AS n_distinct,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value,
    avg(number) FILTER (isfinite(number)) AS mean_value
FROM cells
GROUP BY column_name
