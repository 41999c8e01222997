WITH texts AS (
    SELECT sequence_number, try(decode(body)) AS text FROM hub_messages WHERE hub = 'posts'
), bodies AS (
    SELECT sequence_number, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
), posts AS (
    SELECT sequence_number, body ->> 'created_at' AS created_at,
        CASE WHEN regexp_full_match(body ->> 'timestamp', '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d')
            THEN try_cast(body ->> 'timestamp' AS TIMESTAMP) END AS posted_at,
        body ->> 'text' AS post_text
    FROM bodies
), scored AS (
    SELECT *, CASE WHEN post_text IS NOT NULL THEN coalesce(list_avg([
        CASE lower(word) WHEN 'great' THEN 1 WHEN 'good' THEN 0.75 WHEN 'love' THEN 0.5 WHEN 'fast' THEN 0.25
            WHEN 'slow' THEN -0.25 WHEN 'broken' THEN -0.5 WHEN 'bad' THEN -0.75 WHEN 'awful' THEN -1 END::DOUBLE
        FOR word IN regexp_extract_all(post_text, '\p{L}+')
    ]), 0) END AS sentiment
    FROM posts
), windowed AS (
    SELECT date_trunc('minute', posted_at) - to_minutes(unnest([0, 1])) AS window_start, sentiment
    FROM scored
    WHERE posted_at IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 2 MINUTE AS window_end, count(sentiment) AS n_posts,
    if(abs(avg(sentiment)) <= 1e-12, 0, avg(sentiment)) AS avg_sentiment
FROM windowed
GROUP BY window_start
