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
), sales AS (
    SELECT date_trunc('hour', modified_date) AS hour_start,
        order_qty * (1 - unit_price_discount::DOUBLE) * price AS amount
    FROM messages JOIN products USING (product_id)
), hours AS (
    SELECT hour_start, epoch(hour_start)::BIGINT // 3600 AS hour_no, sum(amount) AS total
    FROM sales
    WHERE hour_start IS NOT NULL AND isfinite(amount)
    GROUP BY hour_start
), sums AS (
    SELECT hour_start, total AS sales_1h,
        coalesce(sum(total) OVER (ORDER BY hour_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0) AS previous_1h,
        sum(total) OVER (ORDER BY hour_no RANGE BETWEEN 23 PRECEDING AND CURRENT ROW) AS sales_24h,
        coalesce(sum(total) OVER (ORDER BY hour_no RANGE BETWEEN 47 PRECEDING AND 24 PRECEDING), 0) AS previous_24h
    FROM hours
)
SELECT hour_start, sales_1h, previous_1h,
    CASE WHEN sales_1h - previous_1h >= 0.01 THEN 'up' WHEN previous_1h - sales_1h >= 0.01 THEN 'down'
        ELSE 'flat' END AS trend_1h,
    sales_24h, previous_24h,
    CASE WHEN sales_24h - previous_24h >= 0.01 THEN 'up' WHEN previous_24h - sales_24h >= 0.01 THEN 'down'
        ELSE 'flat' END AS trend_24h
FROM sums
