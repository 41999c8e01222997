WITH texts AS (
    SELECT sequence_number, try(decode(body)) AS text FROM hub_messages WHERE hub = 'orders'
), bodies AS (
    SELECT sequence_number, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
), messages AS (
    SELECT sequence_number, body ->> 'rowguid' AS rowguid,
        try_cast(body ->> 'ProductID' AS BIGINT) AS product_id,
        try_cast(body ->> 'OrderQty' AS INTEGER) AS order_qty,
        try_cast(body ->> 'UnitPriceDiscount' AS FLOAT) AS unit_price_discount,
        CASE WHEN regexp_full_match(body ->> 'ModifiedDate', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(body ->> 'ModifiedDate' AS TIMESTAMP) END AS modified_date
    FROM bodies
)
SELECT rowguid, modified_date, brand, category, model, price, order_qty, unit_price_discount,
    order_qty * (1 - unit_price_discount::DOUBLE) * price AS total_line_item_amt
FROM (FROM order_history UNION ALL BY NAME FROM messages) JOIN products USING (product_id)
QUALIFY rowguid IS NULL OR row_number() OVER (PARTITION BY rowguid ORDER BY sequence_number DESC NULLS LAST) = 1
