-- The catalogue after each movie's last valid line, with what became of each movie.
WITH captured AS (
    SELECT line_id, delivery,
        regexp_extract(
            line || ',', '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 3) || '$', ['a', 'b', 'c']
        ) AS raw
    FROM movie_lines
), unquoted AS (
    SELECT line_id, delivery,
        list_transform(
            [raw.a, raw.b, raw.c],
            lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
        ) AS f
    FROM captured
), delivered AS (
    SELECT TRY_CAST(regexp_extract(f[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS movie_id,
        nullif(f[2], '') AS title, nullif(f[3], '') AS genres
    FROM unquoted
    WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY delivery DESC, line_id DESC) = 1
)
SELECT movie_id, d.title, d.genres,
    CASE
        WHEN m.movie_id IS NULL THEN 'inserted'
        WHEN m.title IS DISTINCT FROM d.title OR m.genres IS DISTINCT FROM d.genres THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM delivered d LEFT JOIN movies m USING (movie_id)
UNION ALL
SELECT *, 'unchanged' FROM movies ANTI JOIN delivered USING (movie_id)
