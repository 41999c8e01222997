WITH texts AS (
    SELECT sequence_number, try(decode(body)) AS text FROM hub_messages WHERE hub = 'flights'
), bodies AS (
    SELECT sequence_number, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
), messages AS (
    SELECT sequence_number, airline_name, alliance, body ->> 'TailNum' AS tail_num,
        try_cast(body ->> 'Year' AS INTEGER) AS flight_year,
        try_cast(body ->> 'Month' AS INTEGER) AS flight_month,
        try_cast(body ->> 'DayOfMonth' AS INTEGER) AS day_of_month,
        try_cast(body ->> 'FlightNum' AS INTEGER) AS flight_num,
        try_cast(body ->> 'ActualElapsedTime' AS INTEGER) AS actual_elapsed_time,
        try_cast(body ->> 'arrDelay' AS INTEGER) AS arr_delay,
        try_cast(body ->> 'depDelay' AS INTEGER) AS dep_delay
    FROM bodies JOIN airline_codes ON airline_code = (body ->> 'UniqueCarrier')
), latest AS (
    FROM messages
    QUALIFY flight_num IS NULL OR tail_num IS NULL
        OR row_number() OVER (PARTITION BY flight_num, tail_num, airline_name ORDER BY sequence_number DESC) = 1
), earlier AS (
    FROM flights JOIN airline_codes ON airline_code = unique_carrier
)
SELECT flight_year, flight_month, day_of_month, airline_name, alliance, flight_num, tail_num, actual_elapsed_time,
    arr_delay, dep_delay, arr_delay::BIGINT + dep_delay AS tot_delay
FROM (
    SELECT earlier.* FROM earlier ANTI JOIN latest USING (flight_num, tail_num, airline_name)
    UNION ALL BY NAME
    SELECT latest.* FROM latest LEFT JOIN earlier USING (flight_num, tail_num, airline_name)
)
