SELECT invoice_no, nullif(stock_code, '') AS stock_code, nullif(description, '') AS description, quantity,
    nullif(invoice_date, '') AS invoice_date, unit_price, customer_id, nullif(country, '') AS country
FROM invoice_lines
WHERE load_name IN ('initial', 'append', 'increment')
