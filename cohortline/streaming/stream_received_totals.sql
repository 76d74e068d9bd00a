SELECT visit_id, count(*) AS receipts,
    count(*) FILTER (lower(material_type) = 'pbmc') AS pbmc_received,
    round(coalesce(
        sum(if(lower(vial_status) = 'empty', aliquot_volume, received_volume))
            FILTER (lower(material_type) = 'serum' AND vial_status IS NOT NULL),
        0
    ), 1)::DOUBLE AS serum_received
FROM vial_receipts
JOIN aliquots ON current_label = aliquot_id
JOIN biospecimens USING (specimen_id)
WHERE visit_id IS NOT NULL
GROUP BY visit_id
