SELECT stock_code, count(*) FILTER (load_name = 'initial') AS rows_v0, count(*) AS rows_v1,
    count(*) FILTER (quantity >= 0 OR quantity IS NULL) AS rows_latest,
    (sum(quantity) FILTER (load_name = 'initial'))::BIGINT AS quantity_v0, sum(quantity)::BIGINT AS quantity_v1,
    (sum(quantity) FILTER (quantity >= 0))::BIGINT AS quantity_latest
FROM invoice_lines
GROUP BY stock_code
