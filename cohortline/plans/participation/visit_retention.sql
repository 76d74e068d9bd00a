-- uses: visit_vaccination_timeline
WITH counts AS (
    SELECT coalesce(f.cohort, '(none)') AS cohort, t.visit_index, count(*) AS reached,
        count(*) FILTER (t.data_status = 'Submitted_Data: Current') AS submitted
    FROM visit_vaccination_timeline t
    JOIN visit_vaccination_timeline f ON f.participant_id = t.participant_id AND f.visit_index = 1
    GROUP BY ALL
)
SELECT c.*, c.reached / opening.reached AS retention, c.reached / prior.reached AS step_retention
FROM counts c
JOIN counts opening ON opening.cohort = c.cohort AND opening.visit_index = 1
LEFT JOIN counts prior ON prior.cohort = c.cohort AND prior.visit_index = c.visit_index - 1
