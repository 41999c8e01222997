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
), lexicon AS (
    SELECT lower(word) AS word, avg(DISTINCT weight) AS weight FROM sentiment_lexicon WHERE isfinite(weight) GROUP BY 1
), occurrences AS (
    SELECT sequence_number, posted_at, lower(unnest(regexp_extract_all(post_text, '\p{L}+') || [NULL])) AS word
    FROM posts
    WHERE post_text IS NOT NULL
), scored AS (
    SELECT posted_at, coalesce(avg(weight), 0) AS sentiment
    FROM occurrences LEFT JOIN lexicon USING (word)
    GROUP BY sequence_number, posted_at
)
SELECT posted_at::DATE AS post_date, count(*) AS n_posts, count(*) FILTER (sentiment > 0.1 + 1e-12) AS n_positive,
    avg(sentiment) AS avg_sentiment
FROM scored
GROUP BY ALL
