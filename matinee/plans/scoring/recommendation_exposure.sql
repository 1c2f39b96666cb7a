-- How many users have each movie as a candidate, on their list and in first place.
WITH seeds AS (
    SELECT user_id, genres
    FROM ratings JOIN movies USING (movie_id)
    WHERE genres IS NOT NULL
    GROUP BY user_id, genres
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genres) = 1
), candidates AS (
    SELECT user_id, movie_id
    FROM seeds JOIN movies USING (genres) ANTI JOIN ratings USING (user_id, movie_id)
), ranked_candidates AS (
    SELECT user_id, movie_id,
        list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction,
        row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank
    FROM candidates JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
)
SELECT movie_id, count(rank) AS n_eligible,
    count(*) FILTER (rank <= 5) AS n_recommended, count(*) FILTER (rank = 1) AS n_first
FROM movies LEFT JOIN ranked_candidates USING (movie_id)
GROUP BY movie_id
