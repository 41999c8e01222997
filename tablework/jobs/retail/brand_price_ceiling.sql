SELECT brand, count(*) AS n_priced, max(price) AS max_price
FROM products
WHERE isfinite(price)
GROUP BY brand
HAVING count(*) > 1
