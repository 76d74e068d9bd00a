-- Accrual doses with their day as a number, and whether each is a shot.
SELECT *,
    CASE WHEN regexp_full_match(study_day_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
        THEN trim(study_day_text)::DOUBLE END AS study_day,
    coalesce(dose_status ^@ 'Dose' OR dose_status ^@ 'Booster', false) AS is_shot
FROM accrual_doses
