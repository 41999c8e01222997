SELECT movie_id, user_id, rating,
    CASE WHEN rated_at BETWEEN -62135596800 AND 253402300799
        THEN make_timestamp(rated_at * 1000000)::DATE END AS review_date,
    nullif(title, '') AS title,
    try_cast(regexp_extract(title, '\(([0-9]{4})\)[^()]*$', 1) AS INTEGER) AS movie_year,
    unnest(string_split(nullif(genres, ''), '|')) AS genre
FROM movie_ratings JOIN movies USING (movie_id)
