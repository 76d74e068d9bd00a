-- Submitted doses with whether each is void, and whether it is a shot.
SELECT *,
    coalesce(lower(dose_comment) IN (
        'dose was previously linked to the wrong visit number.',
        'vaccine status does not exist, input error',
        'record previously submitted in error.'
    ), false) AS is_void,
    coalesce(NOT is_void AND (dose_status ^@ 'Dose' OR dose_status ^@ 'Booster'), false) AS is_shot
FROM submitted_doses
