-- The rejected ratings, each with its first fault.
WITH checked AS (
    SELECT *,
        CASE
            WHEN user_id IS NULL OR movie_id IS NULL THEN 'missing_id'
            WHEN rating IS NULL OR NOT isfinite(rating) THEN 'missing_rating'
            WHEN rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5) THEN 'off_scale'
            WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie'
            WHEN row_number() OVER copies > 1 THEN 'repeat'
        END AS reason
    FROM ratings
    WINDOW copies AS (PARTITION BY user_id, movie_id, rating, rated_at)
)
SELECT * FROM checked WHERE reason IS NOT NULL
