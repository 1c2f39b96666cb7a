-- Each movie's ten nearest movies by the cosine of their vectors.
WITH vectors AS (
    SELECT movie_id, features::DOUBLE[] AS features
    FROM movie_factors SEMI JOIN movies USING (movie_id)
    WHERE list_max(features) > 0
), cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id,
        list_cosine_similarity(a.features, b.features) AS similarity
    FROM vectors a JOIN vectors b ON a.movie_id <> b.movie_id
)
SELECT movie_id, row_number() OVER nearest::INT AS rank, similar_movie_id, similarity
FROM cosines
WINDOW nearest AS (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)
QUALIFY rank <= 10
