-- uses: sample_collection
-- uses as of 2022-07-01: sample_collection
SELECT n.*,
    CASE
        WHEN o.visit_index IS NULL THEN 'inserted' WHEN n IS DISTINCT FROM o THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM sample_collection n
LEFT JOIN earlier_sample_collection o
    ON o.participant_id = n.participant_id AND o.visit_index = n.visit_index
