SELECT
    CASE WHEN arrival_time BETWEEN -62135596800000 AND 253402300799999
        THEN make_timestamp(arrival_time * 1000) END AS recorded_at,
    device, sample_index AS user_id, model, user_name, gt, x, y, z
FROM activity_events
