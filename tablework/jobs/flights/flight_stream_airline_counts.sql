WITH texts AS (
    SELECT sequence_number, try(decode(body)) AS text FROM hub_messages WHERE hub = 'flights'
), bodies AS (
    SELECT sequence_number, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
)
SELECT alliance, airline_name, count(*) AS num_flights
FROM bodies JOIN airline_codes ON airline_code = (body ->> 'UniqueCarrier')
GROUP BY ALL
