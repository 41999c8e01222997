SELECT invoice_no, stock_code, quantity, unit_price,
    avg(unit_price) FILTER (isfinite(unit_price)) OVER (PARTITION BY stock_code) AS avg_price
FROM invoice_lines
WHERE stock_code IS NOT NULL
