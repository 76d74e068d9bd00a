-- uses: parsed_submitted_doses, parsed_accrual_doses, first_visit_offset
WITH submitted AS (
    SELECT participant_id, dose_status, min(raw_day - offset_value) AS submitted_day,
        list(vaccine_type) AS types
    FROM parsed_submitted_doses
    LEFT JOIN first_visit_offset USING (participant_id)
    WHERE is_shot
    GROUP BY ALL
), accrual AS (
    SELECT participant_id, dose_status, min(study_day) AS accrual_day, list(vaccine_type) AS types
    FROM parsed_accrual_doses
    WHERE is_shot
    GROUP BY ALL
)
SELECT participant_id, dose_status, submitted_day, accrual_day,
    CASE
        WHEN a.types IS NULL THEN 'submitted_only'
        WHEN s.types IS NULL THEN 'accrual_only'
        WHEN list_unique(s.types || a.types) > 1 THEN 'type_conflict'
        WHEN submitted_day IS NULL OR accrual_day IS NULL THEN 'undated'
        WHEN submitted_day <> accrual_day THEN 'day_conflict'
        ELSE 'agree'
    END AS verdict
FROM submitted s
FULL JOIN accrual a USING (participant_id, dose_status)
WHERE participant_id IS NOT NULL
