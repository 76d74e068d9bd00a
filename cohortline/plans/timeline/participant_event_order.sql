-- uses: numbered_visits, reconcile_doses, parsed_accrual_doses
WITH doses AS (
    SELECT participant_id, 'submitted' AS feed, study_day, dose_status, vaccine_type
        FROM reconcile_doses
    UNION ALL
    SELECT participant_id, 'accrual', study_day, dose_status, vaccine_type FROM parsed_accrual_doses
), history AS (
    SELECT participant_id, feed, 'visit' AS event_kind, coalesce(study_day, -1000)::DOUBLE
        AS study_day,
        visit_index, 'N/A' AS dose_status, NULL::VARCHAR AS vaccine_type
    FROM numbered_visits
    UNION ALL
    SELECT participant_id, feed, 'dose', coalesce(study_day, -1000),
        NULL, coalesce(dose_status, 'N/A'), vaccine_type
    FROM doses
    SEMI JOIN numbered_visits USING (participant_id, feed)
)
SELECT participant_id, feed,
    row_number() OVER (
        PARTITION BY participant_id, feed
        ORDER BY study_day, dose_status DESC, visit_index NULLS LAST, vaccine_type NULLS LAST
    )::INTEGER AS event_position,
    event_kind, study_day, visit_index, dose_status, vaccine_type
FROM history
