WITH links(child_table, parent_table, named_ids) AS (
    SELECT 'submitted_visits', 'participants', list(participant_id) FROM submitted_visits
    UNION ALL SELECT 'visit_offsets', 'participants', list(participant_id) FROM visit_offsets
    UNION ALL SELECT 'submitted_doses', 'participants', list(participant_id) FROM submitted_doses
    UNION ALL SELECT 'biospecimens', 'participants', list(participant_id) FROM biospecimens
    UNION ALL SELECT 'accrual_participants', 'participants', list(participant_id)
        FROM accrual_participants
    UNION ALL SELECT 'accrual_visits', 'accrual_participants', list(participant_id)
        FROM accrual_visits
    UNION ALL SELECT 'accrual_doses', 'accrual_participants', list(participant_id)
        FROM accrual_doses
    UNION ALL SELECT 'test_reports', 'submitted_visits', list(visit_id) FROM test_reports
    UNION ALL SELECT 'biospecimens', 'submitted_visits', list(visit_id) FROM biospecimens
    UNION ALL SELECT 'aliquots', 'biospecimens', list(specimen_id) FROM aliquots
    UNION ALL SELECT 'vial_receipts', 'aliquots', list(current_label) FROM vial_receipts
), parents(parent_table, id) AS (
    SELECT 'participants', participant_id FROM participants
    UNION ALL SELECT 'accrual_participants', participant_id FROM accrual_participants
    UNION ALL SELECT 'submitted_visits', visit_id FROM submitted_visits
    UNION ALL SELECT 'biospecimens', specimen_id FROM biospecimens
    UNION ALL SELECT 'aliquots', aliquot_id FROM aliquots
), lost AS (
    SELECT *, true AS is_lost
    FROM (SELECT child_table, parent_table, unnest(named_ids) AS id FROM links)
    ANTI JOIN parents USING (parent_table, id)
)
SELECT child_table, parent_table, child_rows,
    count(*) FILTER (is_lost AND id IS NULL) AS null_rows,
    count(id) AS dangling_rows,
    count(DISTINCT id) AS dangling_ids
FROM (SELECT child_table, parent_table, coalesce(len(named_ids), 0) AS child_rows FROM links)
LEFT JOIN lost USING (child_table, parent_table)
GROUP BY ALL
