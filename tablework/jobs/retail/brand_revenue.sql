SELECT p_brand, count(*) AS n_lines, sum(amount) FILTER (isfinite(amount)) AS total_amount
FROM (
    SELECT p_brand, l_quantity * (1 - l_discount) * p_retailprice AS amount
    FROM lineitem JOIN part ON l_partkey = p_partkey
)
GROUP BY p_brand
