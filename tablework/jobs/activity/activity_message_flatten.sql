WITH texts AS (
    SELECT sequence_number, try(decode(body)) AS text FROM hub_messages WHERE hub = 'activity'
), bodies AS (
    SELECT sequence_number, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
), timed AS (
    SELECT *, try_cast(body ->> 'Arrival_Time' AS BIGINT) AS millis,
        try_cast(body ->> 'Creation_Time' AS BIGINT) AS nanos
    FROM bodies
)
SELECT sequence_number,
    CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999
        THEN date_trunc('second', make_timestamp(millis * 1000)) END AS arrival_time,
    make_timestamp(nanos // 1000 - (nanos % 1000 < 0)::BIGINT) AS creation_time,
    body ->> 'Device' AS device,
    try_cast(body ->> 'Index' AS BIGINT) AS sample_index,
    body ->> 'Model' AS model,
    body ->> 'User' AS user_name,
    body ->> 'gt' AS gt,
    try_cast(body ->> 'x' AS DOUBLE) AS x,
    try_cast(body ->> 'y' AS DOUBLE) AS y,
    try_cast(body ->> 'z' AS DOUBLE) AS z,
    body ->> 'id' AS reading_id,
    body ->> '$.geolocation.country' AS country,
    body ->> '$.geolocation.city' AS city,
    body ->> '$.geolocation.PostalCode' AS postal_code,
    body ->> '$.geolocation.StateProvince' AS state_province
FROM timed
