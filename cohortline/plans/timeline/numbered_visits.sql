WITH visits AS (
    SELECT participant_id, 'submitted' AS feed, visit_id, visit_number,
        raw_day - min(raw_day) OVER (PARTITION BY participant_id) AS study_day, cohort
    FROM submitted_visits
    WHERE participant_id IN (SELECT participant_id FROM participants)
    UNION ALL
    SELECT participant_id, 'accrual', NULL, visit_number, study_day, cohort
    FROM accrual_visits
    WHERE participant_id IN (SELECT participant_id FROM accrual_participants)
)
SELECT participant_id, feed,
    row_number() OVER (
        PARTITION BY participant_id, feed
        ORDER BY study_day NULLS LAST, visit_number NULLS LAST, visit_id NULLS LAST,
            cohort NULLS LAST
    )::INTEGER AS visit_index,
    visit_id, visit_number, study_day, cohort
FROM visits
