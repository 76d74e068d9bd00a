-- uses: parsed_accrual_doses
SELECT participant_id, max(study_day) AS last_day,
    first(dose_status ORDER BY study_day DESC, dose_status) AS dose_status,
    first(vaccine_type ORDER BY study_day DESC, dose_status, vaccine_type NULLS LAST)
        AS vaccine_type,
    list(DISTINCT study_day ORDER BY study_day DESC)[2] AS previous_day,
    count(DISTINCT study_day) AS shot_days
FROM parsed_accrual_doses
WHERE is_shot AND participant_id IS NOT NULL AND study_day IS NOT NULL
GROUP BY participant_id
