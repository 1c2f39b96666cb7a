-- Each catalogue movie's audience, mean, spread, median and star histogram.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT movie_id, count(rating) AS n_ratings, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, stddev_pop(rating) AS stddev_rating,
    median(rating) AS median_rating,
    [
        count(*) FILTER (rating = 0.5), count(*) FILTER (rating = 1.0),
        count(*) FILTER (rating = 1.5), count(*) FILTER (rating = 2.0),
        count(*) FILTER (rating = 2.5), count(*) FILTER (rating = 3.0),
        count(*) FILTER (rating = 3.5), count(*) FILTER (rating = 4.0),
        count(*) FILTER (rating = 4.5), count(*) FILTER (rating = 5.0)
    ] AS histogram
FROM movies LEFT JOIN usable USING (movie_id)
GROUP BY movie_id
