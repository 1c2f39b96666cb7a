-- The five unseen movies with most positive reviews for each requester without a vector.
WITH sentiment AS (
    SELECT movie_id,
        count(*) FILTER (rating >= 4) AS positive_count,
        count(*) FILTER (rating < 4) AS negative_count,
        positive_count / count(*) * 100 AS positive_percentage,
        negative_count / count(*) * 100 AS negative_percentage
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
    GROUP BY movie_id
), requesting AS (
    SELECT DISTINCT user_id FROM requests WHERE route = '/recommendation' AND user_id IS NOT NULL
), offers AS (
    SELECT user_id, movie_id, title, positive_count
    FROM movies JOIN sentiment USING (movie_id) JOIN requesting ON positive_count > 0
    WHERE user_id NOT IN (SELECT user_id FROM user_factors)
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY positive_count DESC, movie_id)::INT AS rank,
    movie_id, title, positive_count
FROM offers ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 5
