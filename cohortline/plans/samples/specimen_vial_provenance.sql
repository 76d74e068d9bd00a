-- uses: parsed_specimens, parsed_aliquots
SELECT specimen_id, aliquot_id, visit_id, specimen_type, aliquot_volume,
    CASE
        WHEN a.aliquot_id IS NULL THEN 'left_only' WHEN b.specimen_id IS NULL THEN 'right_only'
        ELSE 'both'
    END AS side
FROM (SELECT * FROM parsed_specimens WHERE NOT is_void) b
FULL JOIN (SELECT * FROM parsed_aliquots WHERE NOT is_void) a USING (specimen_id)
