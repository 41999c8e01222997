SELECT flight_year::BIGINT * 10000 + flight_month::BIGINT * 100 + day_of_month AS date_key, unique_carrier,
    count(*) AS flight_count, sum(distance_miles)::BIGINT AS total_distance
FROM flights
GROUP BY ALL
HAVING count(*) > 100
