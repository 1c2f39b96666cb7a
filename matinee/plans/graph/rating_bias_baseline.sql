-- User and movie biases after twenty half steps that refit movies and users in turn.
WITH RECURSIVE usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), links AS (
    SELECT unnest(['user', 'movie']) AS side, unnest([user_id, movie_id]) AS id,
        unnest(['movie', 'user']) AS other_side, unnest([movie_id, user_id]) AS other_id,
        rating - (SELECT avg(rating) FROM usable) AS surplus
    FROM usable
), biases AS (
    SELECT 0 AS step, 'user' AS side, user_id AS id, count(*) AS n_ratings, 0::DOUBLE AS bias
    FROM usable
    GROUP BY user_id
    UNION ALL
    SELECT step + 1, other_side, other_id, count(*), sum(surplus - bias) / (count(*) + 10)
    FROM biases JOIN links USING (side, id)
    WHERE step < 20
    GROUP BY step, other_side, other_id
)
SELECT side, id, n_ratings, (SELECT avg(rating) FROM usable) + bias AS baseline
FROM biases
WHERE step >= 19
