SELECT unique_carrier,
    count(*) FILTER (day_of_week = 1) AS day_1,
    count(*) FILTER (day_of_week = 2) AS day_2,
    count(*) FILTER (day_of_week = 3) AS day_3,
    count(*) FILTER (day_of_week = 4) AS day_4,
    count(*) FILTER (day_of_week = 5) AS day_5,
    count(*) FILTER (day_of_week = 6) AS day_6,
    count(*) FILTER (day_of_week = 7) AS day_7
FROM flights
GROUP BY unique_carrier
