-- The five movies with most reviews from 3.5 stars for each requested genre.
WITH asked_genres AS (
    SELECT DISTINCT genre FROM requests WHERE route = '/genre'
), lenient_sentiment AS (
    SELECT movie_id,
        count(*) FILTER (rating >= 3.5) AS positive_count,
        count(*) FILTER (rating < 3.5) AS negative_count,
        positive_count / count(*) * 100 AS positive_percentage,
        negative_count / count(*) * 100 AS negative_percentage
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
    GROUP BY movie_id
)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY positive_count DESC NULLS LAST, movie_id)::INT
        AS rank,
    movie_id, title, genres,
    positive_count, negative_count, positive_percentage, negative_percentage
FROM asked_genres JOIN movies ON contains(genres, genre)
LEFT JOIN lenient_sentiment USING (movie_id)
QUALIFY rank <= 5
