-- The five movies with most positive ratings in the four weeks from each Thursday.
WITH dated AS (
    SELECT *, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
        AND rated_at IS NOT NULL
), windowed AS (
    SELECT movie_id, day - ((isodow(day) + 3) % 7)::INT - unnest([0, 7, 14, 21]) AS thursday
    FROM dated
    WHERE rating >= 4
)
SELECT thursday::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
    row_number() OVER (PARTITION BY thursday ORDER BY count(*) DESC, movie_id)::INT AS rank,
    movie_id, title, count(*) AS n_positive
FROM windowed JOIN movies USING (movie_id)
GROUP BY thursday, movie_id, title
QUALIFY rank <= 5
