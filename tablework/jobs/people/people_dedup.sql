SELECT *
FROM (
    SELECT nullif(first_name, '') AS first_name, nullif(middle_name, '') AS middle_name,
        nullif(last_name, '') AS last_name, nullif(gender, '') AS gender, birth_date, salary, nullif(ssn, '') AS ssn
    FROM people
)
QUALIFY row_number() OVER (
    PARTITION BY lower(first_name), lower(middle_name), lower(last_name), replace(ssn, '-', ''),
        gender, birth_date, salary
    ORDER BY first_name DESC, middle_name DESC, last_name DESC, ssn DESC
) = 1
