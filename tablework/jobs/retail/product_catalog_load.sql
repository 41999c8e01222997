SELECT product_id, nullif(category, '') AS category, nullif(brand, '') AS brand, nullif(model, '') AS model, price,
    nullif(processor, '') AS processor, nullif(screen_size, '') AS screen_size, nullif(display, '') AS display
FROM products
