-- The valid delivered tag lines as typed rows.
WITH captured AS (
    SELECT line_id, delivery,
        regexp_extract(
            line || ',', '^' || repeat('("(?:[^"]|"")*"|[^,"]*),', 4) || '$', ['a', 'b', 'c', 'd']
        ) AS raw
    FROM tag_lines
), unquoted AS (
    SELECT line_id, delivery,
        list_transform(
            [raw.a, raw.b, raw.c, raw.d],
            lambda field: if(field ^@ '"', replace(field[2:-2], '""', '"'), field)
        ) AS f
    FROM captured
)
SELECT line_id,
    TRY_CAST(regexp_extract(f[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
    TRY_CAST(regexp_extract(f[2], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS movie_id,
    nullif(f[3], '') AS tag,
    to_timestamp(TRY_CAST(regexp_extract(f[4], '^ *([0-9]{1,10}) *$', 1) AS BIGINT)) AS tagged_at
FROM unquoted
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND tagged_at IS NOT NULL
