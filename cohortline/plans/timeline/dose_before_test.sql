-- uses: tests_with_doses
SELECT participant_id, visit_index, test_day, previous_dose, days_since_dose FROM tests_with_doses
