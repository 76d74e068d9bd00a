-- uses: parsed_specimens, parsed_aliquots
WITH checked AS (
    SELECT current_label, a.specimen_id, unnest([
        if(aliquot_id IS NULL, 'unknown_label', NULL),
        if(a.is_void OR b.is_void, 'void_but_received', NULL),
        if(lower(material_type) <> lower(specimen_type), 'material_mismatch', NULL),
        if(abs(aliquot_volume - received_volume) > 0.1
            AND lower(vial_status) IS DISTINCT FROM 'empty',
            'volume_mismatch', NULL),
        if(r.loaded_at < a.loaded_at, 'received_before_listed', NULL)
    ]) AS issue
    FROM vial_receipts r
    LEFT JOIN parsed_aliquots a ON current_label = aliquot_id
    LEFT JOIN parsed_specimens b ON a.specimen_id = b.specimen_id
)
SELECT current_label, issue, specimen_id FROM checked WHERE issue IS NOT NULL
