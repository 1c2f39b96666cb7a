-- Each movie's positive share over all ratings, tagged ratings and reviews.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), weights AS (
    SELECT user_id, movie_id, count(*) AS weight FROM movie_tags GROUP BY ALL
)
SELECT movie_id, count(*) AS n_ratings, count(weight) AS n_tagged,
    coalesce(sum(weight), 0)::BIGINT AS n_reviews,
    count(*) FILTER (rating >= 4) / n_ratings * 100 AS all_percentage,
    count(weight) FILTER (rating >= 4) / nullif(n_tagged, 0) * 100 AS tagged_percentage,
    sum(weight * (rating >= 4)::INT) / sum(weight) * 100 AS review_percentage
FROM usable SEMI JOIN movies USING (movie_id) LEFT JOIN weights USING (user_id, movie_id)
GROUP BY movie_id
