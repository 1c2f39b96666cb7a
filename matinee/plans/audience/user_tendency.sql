-- Each requesting user's mean rating and whether it is high.
WITH requesting AS (
    SELECT DISTINCT user_id FROM requests WHERE route = '/recommendation' AND user_id IS NOT NULL
)
SELECT user_id, avg(rating) FILTER (isfinite(rating)) AS mean_rating,
    CASE WHEN mean_rating >= 4 THEN 'high' WHEN mean_rating < 4 THEN 'low' END AS tendency
FROM requesting LEFT JOIN ratings USING (user_id)
GROUP BY user_id
