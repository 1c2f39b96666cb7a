-- The unseen movies with each requesting user's commonest genres string.
WITH seeds AS (
    SELECT user_id, genres
    FROM ratings JOIN movies USING (movie_id)
    WHERE genres IS NOT NULL
    GROUP BY user_id, genres
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genres) = 1
), candidates AS (
    SELECT user_id, movie_id
    FROM seeds JOIN movies USING (genres) ANTI JOIN ratings USING (user_id, movie_id)
), requesting AS (
    SELECT DISTINCT user_id FROM requests WHERE route = '/recommendation' AND user_id IS NOT NULL
)
SELECT * FROM candidates SEMI JOIN requesting USING (user_id)
