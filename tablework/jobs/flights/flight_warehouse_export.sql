SELECT flight_year, flight_month, day_of_month, day_of_week,
    nullif(nullif(unique_carrier, ''), 'NA') AS unique_carrier,
    nullif(nullif(origin, ''), 'NA') AS origin,
    nullif(nullif(dest, ''), 'NA') AS dest,
    crs_dep_time, crs_arr_time, dep_delay, arr_delay,
    cancelled <> 0 AS cancelled_flag, false AS diverted_flag, arr_delay >= 15 OR cancelled <> 0 AS arr_delay15_flag
FROM flights
WHERE arr_delay IS NOT NULL AND cancelled IS NOT NULL AND diverted = 0
