SELECT flight_id,
    relative_humidity_origin AS relative_humidity,
    altimeter_origin AS altimeter,
    dry_bulb_celsius_origin AS dry_bulb_celsius,
    wind_speed_origin AS wind_speed,
    visibility_origin AS visibility,
    dew_point_celsius_origin AS dew_point_celsius,
    if(cancelled = 1, 1, 0) + if(diverted = 1, 2, 0) + if(arr_del15 = 1, 4, 0) AS status_bits
FROM flights
