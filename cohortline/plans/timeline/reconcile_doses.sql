-- uses: parsed_submitted_doses, parsed_accrual_doses, first_visit_offset
WITH submitted AS (
    SELECT participant_id, dose_status, vaccine_type, raw_day - offset_value AS study_day
    FROM parsed_submitted_doses
    JOIN first_visit_offset USING (participant_id)
    WHERE NOT is_void AND dose_status IS DISTINCT FROM 'No vaccination event reported'
), accrual AS (
    SELECT * FROM parsed_accrual_doses
        WHERE participant_id IN (SELECT participant_id FROM submitted)
)
SELECT coalesce(s.participant_id, a.participant_id) AS participant_id,
    coalesce(s.dose_status, a.dose_status) AS dose_status,
    coalesce(s.vaccine_type, a.vaccine_type) AS vaccine_type,
    coalesce(s.study_day, trunc(a.study_day)::INTEGER, -1000) AS study_day,
    CASE
        WHEN a.participant_id IS NULL THEN 'submitted'
        WHEN s.participant_id IS NULL THEN 'accrual'
        ELSE 'both'
    END AS dose_source
FROM submitted s
FULL JOIN accrual a
    ON s.participant_id = a.participant_id
    AND s.dose_status IS NOT DISTINCT FROM a.dose_status
    AND s.vaccine_type IS NOT DISTINCT FROM a.vaccine_type
