-- Movies that a user tagged but never rated.
SELECT user_id, movie_id, count(*) AS n_tags, max(tagged_at) AS last_tagged_at
FROM movie_tags ANTI JOIN ratings USING (user_id, movie_id)
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
GROUP BY ALL
