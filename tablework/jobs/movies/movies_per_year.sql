SELECT try_cast(regexp_extract(title, '\(([0-9]{4})\)[^()]*$', 1) AS INTEGER) AS movie_year, count(*) AS n_movies
FROM movies
GROUP BY ALL
