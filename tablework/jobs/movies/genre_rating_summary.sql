SELECT genre, count(*) FILTER (isfinite(rating)) AS total_ratings,
    avg(rating) FILTER (isfinite(rating)) AS average_rating
FROM (
    SELECT rating, unnest(string_split(nullif(genres, ''), '|')) AS genre
    FROM movie_ratings JOIN movies USING (movie_id)
)
GROUP BY genre
