SELECT flight_year, flight_month, day_of_month, airline_name, alliance, flight_num, tail_num, actual_elapsed_time,
    arr_delay, dep_delay, arr_delay::BIGINT + dep_delay AS tot_delay
FROM flights JOIN airline_codes ON airline_code = unique_carrier
