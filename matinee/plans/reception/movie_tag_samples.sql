-- Each catalogue movie's first three tags, by user and tag.
WITH shown_tags AS (
    SELECT movie_id, list(tag ORDER BY user_id NULLS LAST, tag NULLS LAST)[:3] AS tags
    FROM movie_tags
    GROUP BY movie_id
)
SELECT movie_id, coalesce(len(tags), 0)::INT AS n_sampled, tags IS NOT NULL AS has_tags,
    coalesce(tags, []) AS tags
FROM movies LEFT JOIN shown_tags USING (movie_id)
