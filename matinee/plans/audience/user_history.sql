-- Every rating of each requesting user, with title and genres.
WITH requesting AS (
    SELECT DISTINCT user_id FROM requests WHERE route = '/recommendation' AND user_id IS NOT NULL
)
SELECT user_id, movie_id, rating, title, genres
FROM ratings JOIN requesting USING (user_id) LEFT JOIN movies USING (movie_id)
