-- Each genre's five best movies by damped mean rating.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), scores AS (
    SELECT movie_id, count(*) AS n_ratings,
        (sum(rating) + 25 * (SELECT avg(rating) FROM usable)) / (count(*) + 25) AS score
    FROM usable
    GROUP BY movie_id
), genre_names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(none)')
)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id)::INT AS rank,
    movie_id, title, n_ratings, score
FROM scores JOIN movies USING (movie_id) JOIN genre_names USING (movie_id)
QUALIFY rank <= 5
