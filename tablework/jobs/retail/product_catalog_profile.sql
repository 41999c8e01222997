SELECT if(grouping(brand) = 1, 'all', 'brand') AS scope, brand,
    count(*) AS num_products,
    count(DISTINCT model) AS model_count,
    min(price) FILTER (isfinite(price)) AS min_price,
    max(price) FILTER (isfinite(price)) AS max_price,
    avg(price) FILTER (isfinite(price)) AS avg_price
FROM products
GROUP BY ROLLUP (brand)
