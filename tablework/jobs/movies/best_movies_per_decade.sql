WITH qualified AS (
    SELECT try_cast(regexp_extract(title, '\(([0-9]{4})\)[^()]*$', 1) AS INTEGER) // 10 * 10 AS release_decade,
        movie_id, title, count(*) AS total_ratings, avg(rating) AS average_rating
    FROM movie_ratings JOIN movies USING (movie_id)
    WHERE isfinite(rating) AND release_decade IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 30
)
SELECT release_decade,
    row_number() OVER (
        PARTITION BY release_decade ORDER BY average_rating DESC, total_ratings DESC, movie_id
    )::INTEGER AS place,
    movie_id, title, total_ratings, average_rating
FROM qualified
QUALIFY place <= 3
