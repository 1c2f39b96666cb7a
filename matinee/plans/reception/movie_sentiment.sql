-- Each catalogue movie's review counts and shares.
WITH sentiment AS (
    SELECT movie_id,
        count(*) FILTER (rating >= 4) AS positive_count,
        count(*) FILTER (rating < 4) AS negative_count,
        positive_count / count(*) * 100 AS positive_percentage,
        negative_count / count(*) * 100 AS negative_percentage
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
    GROUP BY movie_id
)
SELECT * FROM movies LEFT JOIN sentiment USING (movie_id)
