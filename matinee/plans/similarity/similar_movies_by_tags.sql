-- Each movie's five nearest movies by the Jaccard similarity of their sets of tags.
WITH clean_tags AS (
    SELECT user_id, movie_id, lower(trim(tag, ' ')) AS tag
    FROM movie_tags SEMI JOIN movies USING (movie_id)
    WHERE trim(tag, ' ') <> ''
), tag_sets AS (
    SELECT movie_id, tag, count(*) OVER (PARTITION BY movie_id) AS n
    FROM (SELECT DISTINCT movie_id, tag FROM clean_tags)
), compared AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_shared,
        count(*) / (a.n + b.n - count(*)) AS similarity
    FROM tag_sets a JOIN tag_sets b ON a.tag = b.tag AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.n, b.n
    HAVING n_shared >= 2
)
SELECT movie_id, row_number() OVER nearest::INT AS rank, similar_movie_id, n_shared, similarity
FROM compared
WINDOW nearest AS (PARTITION BY movie_id ORDER BY similarity DESC, similar_movie_id)
QUALIFY rank <= 5
