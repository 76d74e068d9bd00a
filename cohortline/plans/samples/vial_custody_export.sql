SELECT left(visit_id, 2) AS site, visit_id, b.specimen_id, specimen_type, aliquot_id,
    aliquot_volume, received_volume, vial_status,
    CASE
        WHEN b.specimen_id IS NULL THEN 'visit'
        WHEN aliquot_id IS NULL THEN 'specimen'
        WHEN current_label IS NULL THEN 'aliquot'
        ELSE 'received'
    END AS stage
FROM submitted_visits
LEFT JOIN biospecimens b USING (visit_id)
LEFT JOIN aliquots a ON a.specimen_id = b.specimen_id
LEFT JOIN vial_receipts ON current_label = aliquot_id
