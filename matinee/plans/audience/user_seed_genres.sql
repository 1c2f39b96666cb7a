-- The genres strings in every user's history, with the commonest marked.
SELECT user_id, genres, count(*) AS n_ratings,
    genres IS NOT NULL AND row_number()
        OVER (PARTITION BY user_id ORDER BY genres IS NULL, n_ratings DESC, genres) = 1 AS is_seed
FROM ratings LEFT JOIN movies USING (movie_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, genres
