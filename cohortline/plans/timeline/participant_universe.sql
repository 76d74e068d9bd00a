WITH everyone AS (
    SELECT participant_id FROM participants
    UNION SELECT participant_id FROM accrual_participants
    UNION SELECT participant_id FROM submitted_visits
    UNION SELECT participant_id FROM accrual_visits
), counted AS (
    SELECT participant_id,
        (SELECT count(*) FROM submitted_visits v WHERE v.participant_id = e.participant_id)
            AS submitted_rows,
        (SELECT count(*) FROM accrual_visits v WHERE v.participant_id = e.participant_id)
            AS accrual_rows
    FROM everyone e
    WHERE participant_id IS NOT NULL
), covered AS (
    SELECT *,
        submitted_rows > 0
            AND participant_id IN (SELECT participant_id FROM participants) AS by_submitted,
        accrual_rows > 0
            AND participant_id IN (SELECT participant_id FROM accrual_participants) AS by_accrual
    FROM counted
)
SELECT participant_id, submitted_rows, accrual_rows,
    CASE
        WHEN by_submitted AND by_accrual THEN 'both'
        WHEN by_submitted THEN 'submitted'
        WHEN by_accrual THEN 'accrual'
        ELSE 'none'
    END AS coverage
FROM covered
