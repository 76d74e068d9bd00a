-- uses: first_visit_offset
SELECT coalesce(n.participant_id, o.participant_id) AS participant_id,
    CASE WHEN n.participant_id IS NULL THEN o.offset_value ELSE n.offset_value END AS offset_value,
    CASE
        WHEN o.participant_id IS NULL THEN 'inserted'
        WHEN n.participant_id IS NULL THEN 'kept'
        WHEN n.offset_value IS DISTINCT FROM o.offset_value THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM first_visit_offset n
FULL JOIN visit_offsets o ON n.participant_id = o.participant_id
