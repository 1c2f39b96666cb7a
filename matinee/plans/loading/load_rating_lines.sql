-- Delivered rating lines as typed rows.
WITH rating_fields AS (
    SELECT line_id, if(len(string_split(line, ',')) = 4, string_split(line, ','), NULL) AS f
    FROM rating_lines
    WHERE line NOT IN ('', 'userId,movieId,rating,timestamp')
), typed_lines AS (
    SELECT line_id,
        TRY_CAST(regexp_extract(f[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
        TRY_CAST(regexp_extract(f[2], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS movie_id,
        TRY_CAST(regexp_extract(f[3], '^ *([+-]?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS rating,
        to_timestamp(TRY_CAST(regexp_extract(f[4], '^ *([0-9]{1,10}) *$', 1) AS BIGINT))
            AS rated_at,
        user_id IS NOT NULL AND movie_id IS NOT NULL
            AND rating IS NOT NULL AND rated_at IS NOT NULL AS is_valid
    FROM rating_fields
)
SELECT * FROM typed_lines
