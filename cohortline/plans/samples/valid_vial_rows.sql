-- Each valid specimen that names a visit, once per valid vial and once if it has none.
-- uses: parsed_specimens, parsed_aliquots
SELECT visit_id, participant_id, raw_day, specimen_type
FROM parsed_specimens b
LEFT JOIN (SELECT specimen_id FROM parsed_aliquots WHERE NOT is_void) a USING (specimen_id)
WHERE NOT b.is_void AND visit_id IS NOT NULL
