SELECT title, count(*) AS total_ratings, avg(rating) AS average_rating
FROM movie_ratings JOIN movies USING (movie_id)
WHERE isfinite(rating)
GROUP BY title
HAVING count(*) > 30
