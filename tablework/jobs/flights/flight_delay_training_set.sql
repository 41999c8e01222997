SELECT flight_id, if(cancelled = 1, 1, arr_del15) AS label, flight_month, day_of_week, unique_carrier, origin, dest,
    crs_dep_time, crs_arr_time, COLUMNS('_(?:origin|dest)$')
FROM flights
WHERE diverted = 0 AND label IN (0, 1) AND isfinite(COLUMNS('_(?:origin|dest)$'))
    AND flight_month IS NOT NULL AND day_of_week IS NOT NULL AND unique_carrier IS NOT NULL
    AND origin IS NOT NULL AND dest IS NOT NULL AND crs_dep_time IS NOT NULL AND crs_arr_time IS NOT NULL
