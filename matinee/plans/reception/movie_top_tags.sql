-- The three tags that most users put on each movie.
WITH clean_tags AS (
    SELECT user_id, movie_id, lower(trim(tag, ' ')) AS tag
    FROM movie_tags SEMI JOIN movies USING (movie_id)
    WHERE trim(tag, ' ') <> ''
), usage AS (
    SELECT movie_id, tag, count(DISTINCT user_id) AS n_users
    FROM clean_tags
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY n_users DESC, tag)::INT AS rank, tag, n_users
FROM usage
QUALIFY rank <= 3
