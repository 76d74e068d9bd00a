-- uses: visit_vaccination_timeline
-- uses as of 2023-01-01: visit_vaccination_timeline
WITH cells AS (
    SELECT participant_id, visit_index,
        unnest(['cohort', 'accrual_visit_number', 'visit_id', 'study_day',
            'dose_status', 'vaccine_type', 'days_since_dose', 'data_status']) AS column_name,
        unnest([o.cohort, o.accrual_visit_number::VARCHAR, o.visit_id, o.study_day::VARCHAR,
            o.dose_status, o.vaccine_type, o.days_since_dose::VARCHAR, o.data_status]) AS old_value,
        unnest([n.cohort, n.accrual_visit_number::VARCHAR, n.visit_id, n.study_day::VARCHAR,
            n.dose_status, n.vaccine_type, n.days_since_dose::VARCHAR, n.data_status]) AS new_value
    FROM earlier_visit_vaccination_timeline o
    JOIN visit_vaccination_timeline n USING (participant_id, visit_index)
)
SELECT * FROM cells WHERE old_value IS DISTINCT FROM new_value
