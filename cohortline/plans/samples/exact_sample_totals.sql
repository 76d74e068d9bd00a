-- The totals of each submitted visit, volumes as exact decimals.
-- uses: parsed_aliquots
WITH vials AS (
    SELECT visit.visit_id, lower(specimen_type) AS kind, lower(material_type) AS material,
        lower(vial_status) AS status, aliquot_volume AS v, received_volume AS r, is_void
    FROM submitted_visits visit
    LEFT JOIN biospecimens b USING (visit_id)
    LEFT JOIN parsed_aliquots a USING (specimen_id)
    LEFT JOIN vial_receipts ON current_label = aliquot_id
)
SELECT visit_id,
    round(sum(CASE
        WHEN v IS NULL THEN 0
        WHEN kind = 'serum' THEN if(r > v, r, v)
        WHEN kind IS NULL AND material = 'serum' THEN r
        ELSE 0
    END), 1) AS serum_submitted,
    round(sum(CASE
        WHEN material = 'serum' AND status = 'empty' THEN v
        WHEN material = 'serum' AND status <> 'empty' THEN r
        ELSE 0
    END), 1) AS serum_received,
    sum(if(kind = 'serum' AND is_void, v, 0)) AS serum_error,
    count(*) FILTER (kind = 'pbmc') AS pbmc_submitted,
    count(*) FILTER (material = 'pbmc') AS pbmc_received,
    sum(if(kind = 'pbmc' AND is_void, v, 0)) AS pbmc_error
FROM vials
GROUP BY visit_id
