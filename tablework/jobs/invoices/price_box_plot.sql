SELECT country, count(*) AS n_prices, min(unit_price) AS min_price, quantile_cont(unit_price, 0.25) AS q1,
    quantile_cont(unit_price, 0.5) AS median_price, quantile_cont(unit_price, 0.75) AS q3, max(unit_price) AS max_price
FROM invoice_lines
WHERE country IS NOT NULL AND isfinite(unit_price)
GROUP BY country
HAVING count(*) > 1
