SELECT rowguid, modified_date, brand, category, model, price, order_qty, unit_price_discount,
    order_qty * (1 - unit_price_discount::DOUBLE) * price AS total_line_item_amt
FROM order_history JOIN products USING (product_id)
