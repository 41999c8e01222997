SELECT feature, category, count(*) AS n_rows,
    (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INTEGER AS category_index
FROM flights UNPIVOT (category FOR feature IN (unique_carrier, origin, dest))
GROUP BY feature, category
