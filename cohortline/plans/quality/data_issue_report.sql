-- uses: numbered_visits, parsed_tests, parsed_accrual_doses, parsed_accrual_visits
WITH submitted AS (
    SELECT DISTINCT participant_id FROM numbered_visits WHERE feed = 'submitted'
), accrual AS (
    SELECT DISTINCT participant_id FROM numbered_visits WHERE feed = 'accrual'
), anchored AS (
    SELECT participant_id FROM accrual_participants WHERE anchor_date IS NOT NULL
    UNION
    SELECT participant_id FROM participants JOIN submitted USING (participant_id)
    WHERE anchor_date IS NOT NULL
), issues(participant_id, issue) AS (
    SELECT participant_id, 'missing_anchor'
    FROM numbered_visits ANTI JOIN anchored USING (participant_id)
    UNION
    SELECT participant_id, 'bad_number' FROM parsed_accrual_visits WHERE is_bad
    UNION
    SELECT participant_id, 'bad_number' FROM parsed_accrual_doses
    WHERE study_day IS NULL AND study_day_text NOT IN ('N/A', 'NAN', 'Not Reported', 'Not reported')
    UNION
    SELECT participant_id, 'bad_number' FROM parsed_tests
    WHERE raw_day IS NULL AND raw_day_text NOT IN ('N/A', 'NAN', 'Not Reported', 'Not reported')
    UNION
    SELECT participant_id, 'null_test_status' FROM parsed_tests
    WHERE raw_day IS NOT NULL AND test_status IS NULL
    UNION
    SELECT participant_id, 'test_without_visit'
    FROM parsed_tests ANTI JOIN submitted USING (participant_id)
    WHERE raw_day IS NOT NULL
    UNION
    SELECT participant_id, 'doses_without_visits'
    FROM accrual_doses
    SEMI JOIN submitted USING (participant_id)
    ANTI JOIN accrual USING (participant_id)
    UNION
    SELECT participant_id, 'duplicate_accrual_visit' FROM accrual_visits
    GROUP BY participant_id, visit_number HAVING count(*) > 1
)
SELECT * FROM issues WHERE participant_id IS NOT NULL
