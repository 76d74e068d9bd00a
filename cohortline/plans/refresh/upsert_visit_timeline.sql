-- uses: visit_vaccination_timeline
-- uses as of 2022-07-01: visit_vaccination_timeline
SELECT n.*,
    CASE
        WHEN o.visit_index IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM visit_vaccination_timeline n
LEFT JOIN earlier_visit_vaccination_timeline o
    ON o.participant_id = n.participant_id AND o.visit_index = n.visit_index
