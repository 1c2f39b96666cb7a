-- Each requesting user's five best unseen movies of their commonest genres string.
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
), requesting AS (
    SELECT DISTINCT user_id FROM requests WHERE route = '/recommendation' AND user_id IS NOT NULL
), shown_tags AS (
    SELECT movie_id, list(tag ORDER BY user_id NULLS LAST, tag NULLS LAST)[:3] AS tags
    FROM movie_tags
    GROUP BY movie_id
)
SELECT user_id, rank, movie_id, title, genres, coalesce(tags, []) AS tags, prediction
FROM ranked_candidates SEMI JOIN requesting USING (user_id)
JOIN movies USING (movie_id) LEFT JOIN shown_tags USING (movie_id)
WHERE rank <= 5
