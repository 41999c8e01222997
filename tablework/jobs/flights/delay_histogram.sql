SELECT unique_carrier, floor(arr_delay / 15)::BIGINT * 15 AS bin_start, count(*) AS n_flights
FROM flights
WHERE arr_delay IS NOT NULL
GROUP BY ALL
