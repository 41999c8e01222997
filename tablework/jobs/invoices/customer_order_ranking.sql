SELECT customer_id, count(*) AS total_orders, count(DISTINCT country) AS num_countries,
    rank() OVER (ORDER BY count(*) DESC) AS order_rank
FROM invoice_lines
WHERE load_name <> 'upsert'
GROUP BY customer_id
