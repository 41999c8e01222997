SELECT hub,
    CASE WHEN coalesce(octet_length(body), 0) = 0 THEN 'empty'
        WHEN try(json_type(decode(body))) = 'OBJECT' THEN 'readable'
        ELSE 'corrupt' END AS status,
    count(*) AS n_messages, min(sequence_number) AS first_sequence_number
FROM hub_messages
GROUP BY ALL
