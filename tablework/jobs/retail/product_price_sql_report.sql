SELECT product_id, brand, model, price, max(price) OVER (PARTITION BY brand) AS brand_max_price,
    CASE WHEN price >= 200 THEN '>=200' ELSE '<200' END AS price_band
FROM products
WHERE isfinite(price) AND brand IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY brand) > 1
