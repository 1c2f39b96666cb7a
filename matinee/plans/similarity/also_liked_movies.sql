-- Each movie's ten nearest movies by the cosine of their sets of fans.
WITH likes AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings SEMI JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND isfinite(rating) AND rating >= 4
), shared_fans AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL
), sizes AS (
    SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id
), cosines AS (
    SELECT s.*, n_common / sqrt(a.n * b.n) AS similarity
    FROM shared_fans s
    JOIN sizes a ON a.movie_id = s.movie_id JOIN sizes b ON b.movie_id = s.similar_movie_id
    WHERE n_common >= 2
)
SELECT movie_id, row_number() OVER nearest::INT AS rank, similar_movie_id, n_common, similarity
FROM cosines
WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)
QUALIFY rank <= 10
