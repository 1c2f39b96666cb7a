-- Review counts over the old rows and over all rows, each counted from scratch.
WITH review_rows AS (
    SELECT user_id, movie_id, rating, tag, rated_at, tagged_at
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
), aged AS (
    SELECT *,
        coalesce(greatest(rated_at, tagged_at) < TIMESTAMPTZ '2024-07-01 00:00:00Z', true) AS is_old
    FROM review_rows
)
SELECT movie_id,
    count(*) FILTER (is_old AND rating >= 4) AS positive_before,
    count(*) FILTER (is_old AND rating < 4) AS negative_before,
    count(*) FILTER (rating >= 4) AS positive_count,
    count(*) FILTER (rating < 4) AS negative_count
FROM aged SEMI JOIN movies USING (movie_id)
GROUP BY movie_id
