SELECT * EXCLUDE (load_name) FROM invoice_lines WHERE stock_code = '22301'
