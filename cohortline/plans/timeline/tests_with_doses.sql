-- Each assigned test with the dose before it.
-- uses: assign_tests_to_visits, reconcile_doses, visit_dose_state
WITH dose_days AS (
    SELECT participant_id, study_day, dose_status,
        study_day = max(study_day) OVER (PARTITION BY participant_id) AS is_last
    FROM reconcile_doses
    QUALIFY row_number() OVER (
        PARTITION BY participant_id, study_day
        ORDER BY coalesce(dose_status, 'N/A'), vaccine_type DESC NULLS FIRST,
            dose_status NULLS FIRST
    ) = 1
)
SELECT t.*,
    CASE
        WHEN d.study_day IS NULL THEN 'Unvaccinated' WHEN d.is_last THEN d.dose_status
        ELSE v.dose_status
    END AS previous_dose,
    t.test_day - coalesce(d.study_day, 0) AS days_since_dose
FROM assign_tests_to_visits t
JOIN visit_dose_state v
    ON v.participant_id = t.participant_id AND v.visit_index = t.visit_index
        AND v.feed = 'submitted'
ASOF LEFT JOIN dose_days d ON t.participant_id = d.participant_id AND t.test_day >= d.study_day
