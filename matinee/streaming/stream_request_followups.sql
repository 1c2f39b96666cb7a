-- The ratings in the 168 hours after each recommendation request.
WITH asked AS (
    SELECT DISTINCT request_id, user_id, requested_at
    FROM requests
    WHERE route = '/recommendation' AND user_id IS NOT NULL AND requested_at IS NOT NULL
), usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
)
SELECT request_id, q.user_id, count(rating) AS n_ratings,
    count(*) FILTER (rating >= 4) AS n_positive, min(rated_at) AS first_rated_at
FROM asked q LEFT JOIN usable r ON q.user_id = r.user_id
    AND rated_at >= requested_at AND rated_at < requested_at + INTERVAL 168 HOUR
GROUP BY request_id, q.user_id
