-- uses: parsed_specimens, parsed_aliquots
WITH stock AS (
    SELECT visit_id, aliquot_id, received_volume AS volume,
        row_number() OVER largest_first AS place,
        sum(received_volume) OVER largest_first AS running,
        sum(received_volume) OVER (PARTITION BY visit_id) AS total,
        count(*) OVER (PARTITION BY visit_id) AS stock_vials
    FROM vial_receipts
    JOIN parsed_aliquots a ON current_label = aliquot_id
    JOIN parsed_specimens b USING (specimen_id)
    WHERE lower(material_type) = 'serum' AND lower(vial_status) = 'in' AND received_volume > 0
        AND NOT a.is_void AND NOT b.is_void AND visit_id IS NOT NULL
    WINDOW largest_first AS (PARTITION BY visit_id ORDER BY received_volume DESC, aliquot_id)
)
SELECT visit_id, place::INTEGER AS pick_order, aliquot_id, volume::DOUBLE AS received_volume,
    running::DOUBLE AS running_volume, stock_vials
FROM stock
WHERE total >= 2 AND running - volume < 2
