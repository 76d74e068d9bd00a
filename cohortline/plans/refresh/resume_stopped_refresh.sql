-- uses: visit_vaccination_timeline, sample_collection
SELECT participant_id, visit_index, visit_id, study_day, dose_status, data_status,
    event_date, serum_submitted, pbmc_submitted
FROM visit_vaccination_timeline
FULL JOIN sample_collection USING (participant_id, visit_index)
