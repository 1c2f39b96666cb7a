-- Each movie's score over every user's latest rating of it.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), latest AS (
    SELECT * FROM usable
    QUALIFY row_number()
        OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
)
SELECT movie_id, count(*) AS n_users, count(*) FILTER (rating >= 4) AS n_positive,
    avg(rating) AS mean_rating
FROM latest
GROUP BY movie_id
