-- Each requesting user's five best unseen neighbours of the movies they like.
WITH likes AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings SEMI JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND isfinite(rating) AND rating >= 4
), requesting AS (
    SELECT DISTINCT user_id FROM requests WHERE route = '/recommendation' AND user_id IS NOT NULL
), shared_fans AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
), neighbours AS (
    SELECT * FROM shared_fans
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY n_common DESC, similar_movie_id) <= 20
), offers AS (
    SELECT user_id, similar_movie_id AS movie_id, sum(n_common)::BIGINT AS score,
        first(l.movie_id ORDER BY n_common DESC, l.movie_id) AS because_movie_id
    FROM likes l JOIN requesting USING (user_id) JOIN neighbours n ON l.movie_id = n.movie_id
    GROUP BY user_id, similar_movie_id
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
    movie_id, score, because_movie_id
FROM offers ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY rank <= 5
