-- The stored model's error per genre and overall.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), errors AS (
    SELECT movie_id, list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) - rating AS error
    FROM usable JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
), genre_names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(none)')
)
SELECT genre, count(*) AS n, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
FROM errors JOIN genre_names USING (movie_id)
GROUP BY genre
UNION ALL
SELECT NULL, count(*), sqrt(avg(error * error)), avg(abs(error)) FROM errors
