WITH compared AS (
    SELECT price
    FROM products
    WHERE isfinite(price) AND brand IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY brand) > 1
), sides AS (
    SELECT quantile_cont(price, [p / 100 FOR p IN range(101)]) FILTER (price < 200) AS low,
        quantile_cont(price, [p / 100 FOR p IN range(101)]) FILTER (price >= 200) AS high
    FROM compared
)
SELECT pct::INTEGER AS pct, low[pct + 1] AS low_price, high[pct + 1] AS high_price
FROM (SELECT unnest(range(101)) AS pct, low, high FROM sides)
