SELECT first_name, last_name, ssn, digits[1:3] || '-' || digits[4:5] || '-' || digits[6:9] AS ssn_formatted,
    digits[6:9] AS ssn_last4
FROM (
    SELECT *, CASE WHEN regexp_full_match(replace(ssn, '-', ''), '[0-9]{9}') THEN replace(ssn, '-', '') END AS digits
    FROM people
)
