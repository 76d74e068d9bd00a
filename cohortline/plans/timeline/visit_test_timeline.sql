-- uses: tests_with_doses, numbered_visits
WITH last_tests AS (
    SELECT participant_id, visit_index,
        last(test_result ORDER BY test_day, test_status NULLS FIRST)
            FILTER (test_result IS NOT NULL) AS test_result,
        last(days_since_dose ORDER BY test_day, test_status NULLS FIRST) AS days_since_dose,
        last(previous_dose ORDER BY test_day, test_status NULLS FIRST) AS previous_dose
    FROM tests_with_doses
    GROUP BY participant_id, visit_index
)
SELECT v.participant_id, v.visit_index, v.visit_id,
    coalesce(t.test_result, 'No Test Reported') AS test_result,
    t.days_since_dose,
    if(t.visit_index IS NULL, 'N/A', t.previous_dose) AS previous_dose
FROM numbered_visits v
LEFT JOIN last_tests t ON t.participant_id = v.participant_id AND t.visit_index = v.visit_index
WHERE v.feed = 'submitted'
