-- Review counts by genre name and release decade, with subtotals and a grand total.
WITH review_rows AS (
    SELECT user_id, movie_id, rating, tag, rated_at, tagged_at
    FROM ratings JOIN movie_tags USING (user_id, movie_id)
    WHERE isfinite(rating)
), decades AS (
    SELECT movie_id, regexp_extract(title, '\(([0-9]{3})[0-9]\) *$', 1) AS digits,
        if(digits <> '', digits || '0s', 'unknown') AS decade
    FROM movies
), genre_names AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre NOT IN ('', '(none)')
), names_and_all AS (
    SELECT * FROM genre_names UNION ALL SELECT movie_id, NULL FROM movies
)
SELECT genre, decade, count(DISTINCT movie_id) AS n_movies,
    count(*) FILTER (rating >= 4) AS positive_count,
    count(*) FILTER (rating < 4) AS negative_count,
    positive_count / count(*) * 100 AS positive_percentage
FROM review_rows JOIN decades USING (movie_id) JOIN names_and_all USING (movie_id)
GROUP BY genre, ROLLUP (decade)
