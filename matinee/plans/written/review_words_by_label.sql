-- How many positive and negative written reviews hold each common word.
WITH labelled AS (
    SELECT DISTINCT * FROM reviews WHERE label IN (0, 1)
), words AS (
    SELECT id, label, unnest(regexp_extract_all(lower(document), '[\pL\pN]+')) AS word
    FROM labelled
)
SELECT word,
    count(DISTINCT id) FILTER (label = 1) AS n_positive,
    count(DISTINCT id) FILTER (label = 0) AS n_negative,
    ((n_positive + 1) / (SELECT count(*) + 2 FROM labelled WHERE label = 1))
        / ((n_negative + 1) / (SELECT count(*) + 2 FROM labelled WHERE label = 0)) AS ratio
FROM words
GROUP BY word
HAVING count(DISTINCT id) >= 5
