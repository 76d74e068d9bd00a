-- uses: refresh_offsets, sync_anchor_dates, sync_cohorts
SELECT 'visit_offsets' AS table_name, participant_id AS row_id, change_type,
    o.offset_value::VARCHAR AS old_value, n.offset_value::VARCHAR AS new_value
FROM refresh_offsets n
LEFT JOIN visit_offsets o USING (participant_id)
WHERE change_type IN ('inserted', 'updated')
UNION ALL
SELECT 'participants', participant_id, 'updated', old_anchor_date::VARCHAR, anchor_date::VARCHAR
FROM sync_anchor_dates
WHERE changed
UNION ALL
SELECT 'submitted_visits', visit_id, 'updated', o.cohort, n.cohort
FROM sync_cohorts n
JOIN submitted_visits o USING (visit_id)
WHERE changed
