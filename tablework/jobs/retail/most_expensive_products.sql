SELECT row_number() OVER (ORDER BY price DESC, product_id)::INTEGER AS place, product_id, brand, model, price
FROM products
WHERE isfinite(price)
QUALIFY place <= 10
