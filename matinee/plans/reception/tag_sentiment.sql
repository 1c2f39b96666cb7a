-- Each tag's positive and negative reviews.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), clean_tags AS (
    SELECT user_id, movie_id, lower(trim(tag, ' ')) AS tag
    FROM movie_tags SEMI JOIN movies USING (movie_id)
    WHERE trim(tag, ' ') <> ''
)
SELECT tag,
    count(*) FILTER (rating >= 4) AS positive_count,
    count(*) FILTER (rating < 4) AS negative_count,
    count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating
FROM usable JOIN clean_tags USING (user_id, movie_id)
GROUP BY tag
