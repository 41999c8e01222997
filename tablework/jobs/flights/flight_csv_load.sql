SELECT * REPLACE (
    nullif(nullif(unique_carrier, ''), 'NA') AS unique_carrier,
    nullif(nullif(tail_num, ''), 'NA') AS tail_num,
    nullif(nullif(origin, ''), 'NA') AS origin,
    nullif(nullif(dest, ''), 'NA') AS dest
)
FROM flights
