-- Each requested title's reviews from 3.5 stars, with shares as text.
WITH found_titles AS (
    SELECT * FROM movies
    WHERE title IN (SELECT title FROM requests WHERE route = '/movie')
    QUALIFY movie_id = min(movie_id) OVER (PARTITION BY title)
), lenient_sentiment AS (
    SELECT movie_id,
        count(*) FILTER (rating >= 3.5) AS positive_count,
        count(*) FILTER (rating < 3.5) AS negative_count,
        positive_count / count(*) * 100 AS positive_percentage,
        negative_count / count(*) * 100 AS negative_percentage
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
    GROUP BY movie_id
)
SELECT title, movie_id, genres, positive_count, negative_count,
    printf('%d (%.2f%%)', positive_count, positive_percentage) AS positive_text,
    printf('%d (%.2f%%)', negative_count, negative_percentage) AS negative_text
FROM found_titles LEFT JOIN lenient_sentiment USING (movie_id)
