-- Lists made from the ratings before 2024, set against the movies liked from then on.
WITH usable AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating)
), past AS (
    SELECT * FROM ratings WHERE rated_at IS NULL OR rated_at < TIMESTAMPTZ '2024-01-01 00:00:00Z'
), relevant AS (
    SELECT DISTINCT user_id, movie_id, true AS is_hit
    FROM usable SEMI JOIN user_factors USING (user_id) ANTI JOIN past USING (user_id, movie_id)
    WHERE rating >= 4
), seeds AS (
    SELECT user_id, genres
    FROM past JOIN movies USING (movie_id)
    WHERE genres IS NOT NULL
    GROUP BY user_id, genres
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genres) = 1
), candidates AS (
    SELECT user_id, movie_id
    FROM seeds JOIN movies USING (genres) ANTI JOIN past USING (user_id, movie_id)
), ranked_candidates AS (
    SELECT user_id, movie_id,
        list_dot_product(u.features::DOUBLE[], m.features::DOUBLE[]) AS prediction,
        row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id)::INT AS rank
    FROM candidates JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
), outcomes AS (
    SELECT user_id, count(*) AS n_listed, count(is_hit) AS hits,
        sum(1 / log2(rank + 1)) FILTER (is_hit) AS gain
    FROM ranked_candidates LEFT JOIN relevant USING (user_id, movie_id)
    WHERE rank <= 5
    GROUP BY user_id
)
SELECT user_id, n_relevant, coalesce(n_listed, 0)::INT AS n_listed, coalesce(hits, 0)::INT AS hits,
    coalesce(gain, 0) / list_sum([1 / log2(i + 1) FOR i IN range(1, least(5, n_relevant) + 1)])
        AS ndcg
FROM (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY user_id)
LEFT JOIN outcomes USING (user_id)
