-- uses: numbered_visits
WITH accrual AS (SELECT * FROM numbered_visits WHERE feed = 'accrual')
SELECT s.participant_id, s.visit_index, s.visit_id, s.study_day AS submitted_day,
    a.study_day - s.study_day AS drift_days,
    (
        SELECT b.visit_index FROM accrual b
        WHERE b.participant_id = s.participant_id AND abs(b.study_day - s.study_day) <= 6
        ORDER BY abs(b.study_day - s.study_day), b.visit_index
        LIMIT 1
    ) AS better_index
FROM numbered_visits s
JOIN accrual a USING (participant_id, visit_index)
WHERE s.feed = 'submitted' AND abs(a.study_day - s.study_day) > 6
