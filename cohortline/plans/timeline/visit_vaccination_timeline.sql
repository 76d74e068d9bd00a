-- uses: numbered_visits, visit_dose_state, sync_cohorts
WITH visits AS (
    SELECT d.*, n.visit_id, n.visit_number, n.cohort
    FROM visit_dose_state d
    JOIN numbered_visits n USING (participant_id, feed, visit_index)
)
SELECT coalesce(s.participant_id, a.participant_id) AS participant_id,
    coalesce(s.visit_index, a.visit_index) AS visit_index,
    CASE
        WHEN bool_and(a.cohort IS NOT NULL)
            OVER (PARTITION BY coalesce(s.participant_id, a.participant_id))
        THEN split_part(a.cohort, '|', 1)
        ELSE coalesce(a.cohort, c.cohort)
    END AS cohort,
    a.visit_number AS accrual_visit_number,
    coalesce(s.visit_id, 'N/A') AS visit_id,
    if(s.visit_number IS NULL, a.study_day, s.study_day) AS study_day,
    if(s.visit_number IS NULL, a.dose_status, s.dose_status) AS dose_status,
    if(s.visit_number IS NULL, a.vaccine_type, s.vaccine_type) AS vaccine_type,
    if(s.visit_number IS NULL, a.days_since_dose, s.days_since_dose) AS days_since_dose,
    if(s.visit_number IS NULL, 'Accrual Data: Future', 'Submitted_Data: Current') AS data_status
FROM (SELECT * FROM visits WHERE feed = 'submitted') s
FULL JOIN (SELECT * FROM visits WHERE feed = 'accrual') a
    ON s.participant_id = a.participant_id AND s.visit_index = a.visit_index
LEFT JOIN sync_cohorts c ON c.visit_id = s.visit_id
