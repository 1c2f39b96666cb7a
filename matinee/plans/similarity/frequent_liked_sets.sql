-- The sets of movies that many users like together, grown one movie at a time.
WITH RECURSIVE likes AS (
    SELECT DISTINCT user_id, movie_id
    FROM ratings SEMI JOIN movies USING (movie_id)
    WHERE user_id IS NOT NULL AND isfinite(rating) AND rating >= 4
), population AS (
    SELECT count(DISTINCT user_id) AS n_all, greatest(8, n_all / 500) AS needed FROM likes
), holders AS (
    SELECT [movie_id] AS movie_ids, user_id FROM likes
    QUALIFY count(*) OVER (PARTITION BY movie_id) >= (SELECT needed FROM population)
    UNION ALL
    SELECT list_append(h.movie_ids, l.movie_id), h.user_id
    FROM holders h JOIN likes l ON l.user_id = h.user_id AND l.movie_id > h.movie_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY h.movie_ids, l.movie_id) >= (SELECT needed FROM population)
), liked_sets AS (
    SELECT movie_ids, count(*) AS n_users FROM holders GROUP BY movie_ids
)
SELECT movie_ids, len(movie_ids)::INT AS n_movies, n_users,
    n_users / (SELECT n_all FROM population) AS support
FROM liked_sets
WHERE len(movie_ids) > 1
