-- Each rating of a catalogue movie with each of the rater's tags on it.
SELECT user_id, movie_id, title, genres, rating, tag,
    CASE WHEN isfinite(rating) THEN if(rating >= 4, 'positive', 'negative') END AS polarity
FROM ratings JOIN movie_tags USING (user_id, movie_id) JOIN movies USING (movie_id)
