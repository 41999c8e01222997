SELECT brand, count(*) AS n_prices, min(price) AS min_price, quantile_cont(price, 0.25) AS q1,
    quantile_cont(price, 0.5) AS median_price, quantile_cont(price, 0.75) AS q3, max(price) AS max_price
FROM products
WHERE brand IS NOT NULL AND isfinite(price)
GROUP BY brand
HAVING count(*) > 1
ORDER BY max_price DESC, brand
LIMIT 10
