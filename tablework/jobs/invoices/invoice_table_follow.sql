SELECT *, CASE load_name WHEN 'initial' THEN 1 WHEN 'append' THEN 2 ELSE 4 END AS run_no
FROM invoice_lines
WHERE load_name IN ('initial', 'append', 'increment')
