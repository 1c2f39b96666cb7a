-- Each user's sittings, which end after a pause of more than 30 minutes.
WITH dated AS (
    SELECT *, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
        AND rated_at IS NOT NULL
), pauses AS (
    SELECT *,
        epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at)
            AS pause
    FROM dated
), numbered AS (
    SELECT *,
        count(*) FILTER (pause > 1800e6) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
    FROM pauses
)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at,
    count(*) AS n_ratings, avg(rating) AS mean_rating
FROM numbered
GROUP BY user_id, sitting
