-- The five movies with most positive reviews for each requested genre, with three tags.
WITH asked_genres AS (
    SELECT DISTINCT genre FROM requests WHERE route = '/genre'
), sentiment AS (
    SELECT movie_id,
        count(*) FILTER (rating >= 4) AS positive_count,
        count(*) FILTER (rating < 4) AS negative_count,
        positive_count / count(*) * 100 AS positive_percentage,
        negative_count / count(*) * 100 AS negative_percentage
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
    GROUP BY movie_id
), shown_tags AS (
    SELECT movie_id, list(tag ORDER BY user_id NULLS LAST, tag NULLS LAST)[:3] AS tags
    FROM movie_tags
    GROUP BY movie_id
)
SELECT genre,
    row_number() OVER (PARTITION BY genre ORDER BY positive_count DESC NULLS LAST, movie_id)::INT
        AS rank,
    movie_id, title, genres,
    positive_count, negative_count, positive_percentage, negative_percentage,
    coalesce(tags, []) AS tags
FROM asked_genres JOIN movies ON contains(genres, genre)
LEFT JOIN sentiment USING (movie_id) LEFT JOIN shown_tags USING (movie_id)
QUALIFY rank <= 5
