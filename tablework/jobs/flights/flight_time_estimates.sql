SELECT flight_id, distance_km, actual_elapsed_time,
    avg(actual_elapsed_time) OVER () + (distance_km - avg(distance_km) OVER ())
        * if(var_pop(distance_km) OVER () > 0, regr_slope(actual_elapsed_time, distance_km) OVER (), 0) AS expected_time
FROM (SELECT *, distance_miles::DOUBLE * 1.609344 AS distance_km FROM flights)
WHERE distance_km IS NOT NULL AND actual_elapsed_time IS NOT NULL
