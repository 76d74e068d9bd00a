-- uses: numbered_visits
SELECT participant_id, visit_index, s.visit_id,
    s.visit_number AS submitted_visit_number,
    s.study_day AS submitted_study_day,
    s.cohort AS submitted_cohort,
    a.visit_number AS accrual_visit_number,
    a.study_day AS accrual_study_day,
    a.cohort AS accrual_cohort
FROM (SELECT * FROM numbered_visits WHERE feed = 'submitted') s
FULL JOIN (SELECT * FROM numbered_visits WHERE feed = 'accrual') a
    USING (participant_id, visit_index)
