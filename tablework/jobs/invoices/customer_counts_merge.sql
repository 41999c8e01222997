SELECT customer_id, country, count(*) AS total_orders
FROM invoice_lines
WHERE load_name IN ('initial', 'append', 'increment')
GROUP BY customer_id, country, load_name = 'increment' AND (customer_id IS NULL OR country IS NULL)
