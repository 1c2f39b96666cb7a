-- The reception and three tags of each requested title.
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
), shown_tags AS (
    SELECT movie_id, list(tag ORDER BY user_id NULLS LAST, tag NULLS LAST)[:3] AS tags
    FROM movie_tags
    GROUP BY movie_id
)
SELECT title, movie_id, genres,
    positive_count, negative_count, positive_percentage, negative_percentage,
    coalesce(tags, []) AS tags
FROM found_titles LEFT JOIN sentiment USING (movie_id) LEFT JOIN shown_tags USING (movie_id)
