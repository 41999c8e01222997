SELECT
    CASE WHEN arrival_time BETWEEN -62135596800000 AND 253402300799999
        THEN date_trunc('second', make_timestamp(arrival_time * 1000)) END AS arrival_time,
    make_timestamp(creation_time // 1000 - (creation_time % 1000 < 0)::BIGINT) AS creation_time,
    device, sample_index, model, user_name, gt, x, y, z,
    geolocation.country AS country, geolocation.city AS city, alpha3_code AS country_code3
FROM activity_events LEFT JOIN country_codes ON english_short_name = geolocation.country
