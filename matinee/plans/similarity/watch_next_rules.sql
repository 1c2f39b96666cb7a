-- Rules from each frequent set to one more movie that its fans often like.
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
SELECT given.movie_ids AS liked_ids, single.movie_ids[1] AS movie_id, whole.n_users,
    whole.n_users / given.n_users AS confidence,
    confidence * (SELECT n_all FROM population) / single.n_users AS lift
FROM liked_sets whole
JOIN liked_sets single ON len(single.movie_ids) = 1 AND single.movie_ids[1] IN whole.movie_ids
JOIN liked_sets given
    ON given.movie_ids = [id FOR id IN whole.movie_ids IF id <> single.movie_ids[1]]
WHERE confidence >= 0.3
