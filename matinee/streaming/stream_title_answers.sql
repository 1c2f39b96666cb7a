-- One answer for each title request.
WITH found_titles AS (
    SELECT * FROM movies
    WHERE title IN (SELECT title FROM requests WHERE route = '/movie')
    QUALIFY movie_id = min(movie_id) OVER (PARTITION BY title)
), sentiment AS (
    SELECT movie_id,
        count(*) FILTER (rating >= 4) AS positive_count,
        count(*) FILTER (rating < 4) AS negative_count,
        positive_count / count(*) * 100 AS positive_percentage,
        negative_count / count(*) * 100 AS negative_percentage
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
    GROUP BY movie_id
)
SELECT DISTINCT request_id, title, movie_id, positive_count, negative_count
FROM requests LEFT JOIN found_titles USING (title) LEFT JOIN sentiment USING (movie_id)
WHERE route = '/movie'
