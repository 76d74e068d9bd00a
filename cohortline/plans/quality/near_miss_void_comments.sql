-- DuckDB counts edits in bytes. The error comments are ASCII, so any other character can stand as
-- one byte that they do not contain.
-- uses: aliquot_errors
WITH comments AS (
    SELECT aliquot_comment, count(*) AS vials,
        regexp_replace(lower(aliquot_comment), '[^\x00-\x7f]', '#', 'g') AS plain
    FROM aliquots
    WHERE aliquot_comment IS NOT NULL
    GROUP BY aliquot_comment
)
SELECT aliquot_comment, error_comment, edit_distance, vials
FROM comments, LATERAL (
    SELECT error_comment, levenshtein(plain, lower(error_comment))::INTEGER AS edit_distance
    FROM aliquot_errors
    ORDER BY edit_distance, place
    LIMIT 1
)
WHERE edit_distance BETWEEN 1 AND 10
