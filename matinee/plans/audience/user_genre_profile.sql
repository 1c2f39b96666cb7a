-- How much of each genre every user rates, and how highly.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), genre_names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(none)')
), totals AS (
    SELECT user_id, count(*) AS n_all FROM usable GROUP BY user_id
)
SELECT user_id, genre, count(*) AS n_ratings, avg(rating) AS mean_rating,
    count(*) / n_all AS share, if(mean_rating >= 4, 'high', 'low') AS tendency
FROM usable JOIN genre_names USING (movie_id) JOIN totals USING (user_id)
GROUP BY user_id, genre, n_all
