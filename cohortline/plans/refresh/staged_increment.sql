-- uses: visit_vaccination_timeline, sample_collection
SELECT *
FROM visit_vaccination_timeline
FULL JOIN sample_collection USING (participant_id, visit_index)
