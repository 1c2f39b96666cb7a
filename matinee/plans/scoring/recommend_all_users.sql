-- Every known user's five best unseen movies, by scoring all of them.
WITH unrated_pairs AS (
    SELECT user_id, movie_id, prediction
    FROM (
        SELECT u.user_id, m.movie_id,
            list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction
        FROM user_factors u, movie_factors m
    ) SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank,
    movie_id, prediction
FROM unrated_pairs
QUALIFY rank <= 5
