SELECT count(*) AS n_rows,
    CASE WHEN count(DISTINCT dep_delay) > 1 THEN regr_slope(arr_delay, dep_delay) END AS slope,
    CASE WHEN count(DISTINCT dep_delay) > 1 THEN regr_intercept(arr_delay, dep_delay) END AS intercept,
    slope * 20 + intercept AS prediction_at_20
FROM flights
WHERE dep_delay IS NOT NULL AND arr_delay IS NOT NULL
