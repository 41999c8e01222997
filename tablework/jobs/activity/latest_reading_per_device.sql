SELECT user_name, device, creation_time, arrival_time, reading_id, gt
FROM activity_events
QUALIFY row_number() OVER (
    PARTITION BY user_name, device
    ORDER BY creation_time DESC NULLS LAST, arrival_time DESC NULLS LAST, reading_id DESC NULLS LAST, gt DESC NULLS LAST
) = 1
