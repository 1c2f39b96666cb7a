-- The stored model's prediction for every rated pair that it knows.
SELECT DISTINCT user_id, movie_id,
    list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction
FROM ratings JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
