-- Each movie's ratings by month, with its running mean and three-month positive share.
WITH dated AS (
    SELECT *, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
        AND rated_at IS NOT NULL
), months AS (
    SELECT DISTINCT movie_id, date_trunc('month', day)::DATE AS month FROM dated
)
SELECT m.movie_id, m.month,
    count(*) FILTER (r.day >= m.month) AS n_ratings,
    avg(rating) FILTER (r.day >= m.month) AS mean_rating,
    avg(rating) AS running_mean,
    avg((rating >= 4)::INT) FILTER (r.day >= m.month - INTERVAL 2 MONTH) * 100
        AS recent_positive_percentage
FROM months m JOIN dated r ON m.movie_id = r.movie_id AND r.day <= last_day(m.month)
GROUP BY m.movie_id, m.month
