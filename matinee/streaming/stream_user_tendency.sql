-- Every user's mean rating, tendency and latest time.
SELECT user_id, count(*) AS n_ratings, avg(rating) AS mean_rating,
    if(mean_rating >= 4, 'high', 'low') AS tendency, max(rated_at) AS last_rated_at
FROM ratings
WHERE user_id IS NOT NULL AND isfinite(rating)
GROUP BY user_id
