-- Days on which a movie got over five times its daily ratings of the 28 days before.
WITH dated AS (
    SELECT *, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
        AND rated_at IS NOT NULL
), raters AS (
    SELECT user_id, count(DISTINCT movie_id) AS n_movies FROM dated GROUP BY user_id
), busy_days AS (
    SELECT movie_id, day, count(*) AS n_ratings, avg(rating) AS mean_rating,
        count(DISTINCT user_id) FILTER (n_movies = 1) AS n_one_movie_users
    FROM dated JOIN raters USING (user_id)
    GROUP BY movie_id, day
    HAVING n_ratings >= 10
)
SELECT d.movie_id, d.day, n_ratings, count(r.rating) AS n_before,
    mean_rating, avg(r.rating) AS mean_before, n_one_movie_users
FROM busy_days d
LEFT JOIN dated r ON d.movie_id = r.movie_id AND r.day BETWEEN d.day - 28 AND d.day - 1
GROUP BY ALL
HAVING 28 * n_ratings > 5 * n_before
