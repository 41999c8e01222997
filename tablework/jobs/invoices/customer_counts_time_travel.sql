SELECT country,
    count(*) FILTER (load_name <> 'increment') AS orders_then,
    count(*) AS orders_now,
    count(*) FILTER (load_name = 'increment') AS new_entries
FROM invoice_lines
WHERE load_name IN ('initial', 'append', 'increment')
GROUP BY country
