SELECT movie_year, genre, count(*) AS n_ratings
FROM (
    SELECT try_cast(regexp_extract(title, '\(([0-9]{4})\)[^()]*$', 1) AS INTEGER) AS movie_year,
        unnest(string_split(nullif(genres, ''), '|')) AS genre
    FROM movie_ratings JOIN movies USING (movie_id)
)
GROUP BY ALL
