-- Each reviewed movie's positive count, rank and verdict at 3.5 and at 4 stars.
WITH review_rows AS (
    SELECT user_id, movie_id, rating, tag, rated_at, tagged_at
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
)
SELECT movie_id, count(*) AS n_reviews,
    count(*) FILTER (rating >= 3.5) AS positive_lenient,
    count(*) FILTER (rating >= 4) AS positive_strict,
    rank() OVER (ORDER BY positive_lenient DESC)::INT AS rank_lenient,
    rank() OVER (ORDER BY positive_strict DESC)::INT AS rank_strict,
    positive_lenient > n_reviews / 2 AND NOT positive_strict > n_reviews / 2 AS verdict_flips
FROM review_rows SEMI JOIN movies USING (movie_id)
GROUP BY movie_id
