-- uses: visit_vaccination_timeline
WITH loads AS (
    SELECT participant_id, loaded_at FROM submitted_visits
    UNION ALL SELECT participant_id, loaded_at FROM accrual_visits
    UNION ALL SELECT participant_id, loaded_at FROM submitted_doses
    UNION ALL SELECT participant_id, loaded_at FROM accrual_doses
)
SELECT t.*, EXISTS (
    SELECT * FROM loads
    WHERE loads.participant_id = t.participant_id AND loaded_at >= TIMESTAMP '2023-04-01'
) AS rebuilt
FROM visit_vaccination_timeline t
