-- PageRank of the liked movies after ten steps in which all nodes move at once.
WITH RECURSIVE usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), links AS (
    SELECT DISTINCT unnest(['user', 'movie']) AS side, unnest([user_id, movie_id]) AS id,
        unnest(['movie', 'user']) AS other_side, unnest([movie_id, user_id]) AS other_id
    FROM usable
    WHERE rating >= 4
), scores AS (
    SELECT 0 AS step, side, id, count(*) AS degree, 1::DOUBLE AS score FROM links GROUP BY side, id
    UNION ALL
    SELECT step + 1, other_side, other_id, count(*), 0.15 + 0.85 * sum(score / degree)
    FROM scores JOIN links USING (side, id)
    WHERE step < 10
    GROUP BY step, other_side, other_id
)
SELECT id AS movie_id, degree AS n_likers, score FROM scores WHERE step = 10 AND side = 'movie'
