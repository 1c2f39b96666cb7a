-- Each movie's labelled written reviews beside its mean star rating.
WITH page_elements AS (
    SELECT dump_id, unnest(elements) AS entry, generate_subscripts(elements, 1)::INT AS position
    FROM (
        SELECT dump_id, json_extract(if(json_valid(body), body, '[]'), '$[*]') AS elements
        FROM review_dumps
    )
), page_entries AS (
    SELECT dump_id, position, entry,
        TRY_CAST(entry ->> 'id' AS BIGINT) AS id,
        TRY_CAST(entry ->> 'movie_id' AS BIGINT) AS movie_id
    FROM page_elements
    WHERE json_type(entry) = 'OBJECT'
), stars AS (
    SELECT movie_id, avg(rating) AS mean_rating FROM ratings WHERE isfinite(rating) GROUP BY ALL
)
SELECT movie_id, title,
    count(DISTINCT id) FILTER (label = 1) AS positive_count,
    count(DISTINCT id) FILTER (label = 0) AS negative_count,
    positive_count / count(DISTINCT id) * 100 AS positive_percentage, mean_rating
FROM page_entries JOIN reviews USING (id) JOIN movies USING (movie_id)
LEFT JOIN stars USING (movie_id)
WHERE label IN (0, 1)
GROUP BY movie_id, title, mean_rating
