-- Ratings, users and movies by which of their vectors the stored model lacks.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT
    if(
        u.features IS NULL,
        if(m.features IS NULL, 'cold_both', 'cold_user'),
        if(m.features IS NULL, 'cold_movie', 'warm')
    ) AS status,
    count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM usable LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
GROUP BY status
