SELECT nullif(first_name, '') AS col_0, nullif(middle_name, '') AS col_1, nullif(last_name, '') AS col_2,
    nullif(gender, '') AS col_3, birth_date::VARCHAR AS col_4, salary::VARCHAR AS col_5, nullif(ssn, '') AS col_6
FROM people
