-- uses: parsed_specimens, parsed_aliquots
WITH dose_errors(error_comment) AS (
    VALUES
        ('Dose was previously linked to the wrong visit number.'),
        ('Vaccine Status does not exist, input error'),
        ('Record previously submitted in error.')
), outcomes(table_name, outcome) AS (
    SELECT 'submitted_doses', coalesce(
        error_comment, if(dose_status = 'No vaccination event reported', 'placeholder', 'valid'))
    FROM submitted_doses LEFT JOIN dose_errors ON lower(dose_comment) = lower(error_comment)
    UNION ALL SELECT 'biospecimens', if(is_void, specimen_comment, 'valid') FROM parsed_specimens
    UNION ALL SELECT 'aliquots', coalesce(error_comment, 'valid') FROM parsed_aliquots
)
SELECT table_name, outcome, count(*) AS row_count FROM outcomes GROUP BY ALL
