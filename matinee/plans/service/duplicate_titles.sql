-- Titles that several movies share, with the ratings that a lookup shows and hides.
WITH counted AS (
    SELECT m.movie_id, title, count(r.movie_id) AS n
    FROM movies m LEFT JOIN ratings r ON m.movie_id = r.movie_id
    GROUP BY ALL
)
SELECT title, min(movie_id) AS chosen_movie_id,
    list(movie_id ORDER BY movie_id)[2:] AS hidden_movie_ids,
    arg_min(n, movie_id) AS chosen_ratings,
    (sum(n) - chosen_ratings)::BIGINT AS hidden_ratings
FROM counted
WHERE title IS NOT NULL
GROUP BY title
HAVING count(*) > 1
