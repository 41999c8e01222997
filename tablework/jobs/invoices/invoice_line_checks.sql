WITH outcomes AS (
    SELECT 'code_form' AS check_name, regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?') AS outcome FROM invoice_lines
    UNION ALL SELECT 'service_code', stock_code IN ('FREIGHT', 'FEE') FROM invoice_lines
    UNION ALL SELECT 'quantity_range', quantity BETWEEN 1 AND 100 FROM invoice_lines
    UNION ALL SELECT 'price_missing', unit_price IS NULL OR isnan(unit_price) FROM invoice_lines
    UNION ALL SELECT 'description_trimmed', description IS NOT DISTINCT FROM trim(description, ' ') FROM invoice_lines
)
SELECT check_name, count(*) FILTER (outcome) AS n_true, count(*) FILTER (NOT outcome) AS n_false,
    count(*) FILTER (outcome IS NULL) AS n_unknown
FROM outcomes
GROUP BY check_name
