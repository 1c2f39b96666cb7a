-- The stored model's coverage and error by day.
WITH dated AS (
    SELECT *, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
        AND rated_at IS NOT NULL
), errors AS (
    SELECT day, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) - rating AS error
    FROM dated LEFT JOIN user_factors u USING (user_id) LEFT JOIN movie_factors m USING (movie_id)
)
SELECT day, count(*) AS n_ratings, count(error) AS n_scored,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors
GROUP BY day
