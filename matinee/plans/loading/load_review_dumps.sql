-- One typed row for each entry of each readable review page.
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
)
SELECT dump_id, position, id, movie_id, entry ->> 'author' AS author,
    TRY_CAST(regexp_extract(entry ->> 'date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS review_date,
    entry ->> 'text' AS text
FROM page_entries
