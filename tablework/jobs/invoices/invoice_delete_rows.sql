SELECT * EXCLUDE (load_name) FROM invoice_lines WHERE quantity >= 0 OR quantity IS NULL
